"""Reproducible selection by seeded MD5, independent of partitioning.

A row's rank is the lower-case hex MD5 of ``'<seed>:<key>'``.  Picking the
k smallest of n rows exactly does not need a global sort: rows are counted
per 16-bit hash prefix (at most 65,536 small counts), the prefix bucket
holding the k-th row is found from those counts, and only that one bucket
is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 4


def seeded_md5(seed, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' + key`` (key written in decimal for integers)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def flag_smallest(df: DataFrame, hash_col: str, tie_col: str, k: int, out_col: str = "_selected") -> DataFrame:
    """Mark the ``k`` rows with the smallest ``(hash_col, tie_col)``; ``tie_col`` must be a unique key."""
    if k <= 0:
        return df.withColumn(out_col, F.lit(False))
    bucket = F.conv(F.substring(F.col(hash_col), 1, PREFIX_CHARS), 16, 10).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    counts = sorted((r[0], r[1]) for r in keyed.groupBy("_bucket").count().collect())
    seen, boundary, need = 0, None, 0
    for b, c in counts:
        if seen + c >= k:
            boundary, need = b, k - seen
            break
        seen += c
    if boundary is None:
        return keyed.withColumn(out_col, F.lit(True)).drop("_bucket")
    ranked = (
        keyed.where(F.col("_bucket") == boundary)
        .select("_bucket", tie_col, hash_col)
        .withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(hash_col, tie_col)))
        .where(F.col("_rn") <= need)
        .select(F.col(tie_col).alias("_tie"), F.lit(True).alias("_in_boundary"))
    )
    return (
        keyed.join(ranked, keyed[tie_col] == ranked["_tie"], "left")
        .withColumn(out_col, (F.col("_bucket") < boundary) | F.coalesce(F.col("_in_boundary"), F.lit(False)))
        .drop("_bucket", "_tie", "_in_boundary")
    )


def smallest_per_group(df: DataFrame, group_col: str, hash_col: str, tie_col: str, n: int,
                       rank_col: str = "pick") -> DataFrame:
    """The ``n`` rows with the smallest hash in each group, with their 1-based rank.

    ``row_number() <= n`` over a group is planned with a per-task group limit
    before the shuffle, so a huge group sends only ``n`` rows per task.
    """
    w = Window.partitionBy(group_col).orderBy(hash_col, tie_col)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
