"""Contiguous shards of near equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.common import stored


def _running(rows: DataFrame, partition: str, order: list[str], **sums: Column) -> DataFrame:
    """``rows`` with the global sum of each column over all earlier rows, in the order of the partitions.

    Sums within a partition are added to the totals of the partitions before it; only those
    totals, one row for each partition, meet in one task.
    """
    within = Window.partitionBy(partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy(partition).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(partition).agg(*(F.sum(x).alias(f"{name}_total") for name, x in sums.items()))
    totals = totals.select(partition, *(F.coalesce(F.sum(f"{name}_total").over(before), F.lit(0)).alias(f"{name}_before") for name in sums))
    own = rows.select("*", *(F.coalesce(F.sum(x).over(within), F.lit(0)).alias(f"{name}_within") for name, x in sums.items()))
    placed = own.join(F.broadcast(totals), partition)
    return placed.select(*rows.columns, *((F.col(f"{name}_within") + F.col(f"{name}_before")).alias(name) for name in sums))


def balanced_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents are ordered by the hash of their text, so that equal texts are neighbours, and the
    order is cut at equal shares of the total size (UTF-8 bytes of the text plus 8 for each
    document).  A document belongs to the shard that holds its middle byte.  ``slot`` numbers a
    shard's documents without gaps from 0.

    ``tolerance`` says how far equal sizes give way to keeping equal texts together: a cut inside a
    group of equal texts moves to the group's nearer edge if that is at most this share of a shard
    away.  With 0 groups are divided wherever a cut falls; with ``shards`` none is ever divided.

    Null texts count as empty.  Ids may be null or repeated, repeated rows are placed one by one,
    other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))
    spread = slim.withColumn("tie", F.xxhash64("id")).repartitionByRange("content", "tie")
    dealt = stored(spread.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "shard-sizes")
    order = ["content", "tie", "row"]
    placed = stored(_running(dealt, "part", order, start=F.col("size"), place=F.lit(1)), "shard-places")

    total = placed.agg(F.sum("size")).first()[0] or 0
    target = max(total, 1) / shards
    middle = F.col("start") + F.col("size") / 2
    # The groups of equal texts that a cut falls into: at most one for each cut.
    cut = F.floor((F.col("start") + F.col("size")) / target)
    at_cuts = placed.where((cut > F.floor(F.col("start") / target)) & (cut < shards)).select("content").distinct()
    groups = placed.join(F.broadcast(at_cuts), "content").groupBy("content").agg(F.min("start").alias("first"), F.max(F.col("start") + F.col("size")).alias("last")).collect()
    cuts = []
    for k in range(1, shards):
        at = k * target
        edges = next(([g.first, g.last] for g in groups if g.first < at < g.last), [at])
        edge = min(edges, key=lambda x: abs(x - at))
        cuts.append(edge if abs(edge - at) <= tolerance * target else at)
    shard = sum((F.when(middle >= F.lit(float(x)), 1).otherwise(0) for x in cuts), F.lit(0))
    numbered = placed.withColumn("shard", shard.cast("int"))
    firsts = numbered.groupBy("shard").agg(F.min("place").alias("shard_place"))
    slots = numbered.join(F.broadcast(firsts), "shard")
    return slots.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("shard_place")).cast("bigint").alias("slot"))
