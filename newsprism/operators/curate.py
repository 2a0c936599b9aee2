"""Relating the corpus to the hand-labelled set, deduplication and splits.

Keys are the raw strings: case, white space and HTML count, and a null
key matches a null key (``eqNullSafe``), as set membership does.  Texts are
compared through their SHA-256 (``text_key``), so a join or a grouping on
article bodies shuffles 32-byte keys instead of whole bodies.  The labelled
side is reduced to its distinct keys before every join, and the joins are
plain equi-joins, so AQE can broadcast a small side or split a skewed one
at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.hashing import flag_smallest, seeded_md5
from newsprism.operators.windows import global_position

# The four categories of the labelled set, as typed.
LABELS = ("Ciências", "Eventos", "Informes", "Vagas")
SPLIT_SEED = 42
MAX_BROADCAST_THEMES = 100_000
TEST_FRACTION = 0.1


def text_key(col: str) -> F.Column:
    """SHA-256 of a text column (null for null): equal texts, equal keys."""
    return F.sha2(F.col(col), 256)


def _distinct_keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(text_key(col).alias("_key")).distinct()


def exclude_labelled(corpus: DataFrame, gold: DataFrame, key: str = "content") -> DataFrame:
    """Corpus rows whose ``key`` equals no labelled row's ``key`` (null matches null)."""
    keys = _distinct_keys(gold, key)
    hashed = corpus.withColumn("_ck", text_key(key))
    return hashed.join(keys, hashed["_ck"].eqNullSafe(keys["_key"]), "left_anti").drop("_ck")


def restrict_to_labelled(corpus: DataFrame, gold: DataFrame, key: str = "content") -> DataFrame:
    """Corpus rows whose ``key`` equals some labelled row's ``key``."""
    keys = _distinct_keys(gold, key)
    hashed = corpus.withColumn("_ck", text_key(key))
    return hashed.join(keys, hashed["_ck"].eqNullSafe(keys["_key"]), "left_semi").drop("_ck")


def keep_labelled(corpus: DataFrame, gold: DataFrame) -> DataFrame:
    """Both sides restricted to the contents they share: (side, row_id, content)."""
    corpus_side = restrict_to_labelled(corpus, gold).select(
        F.lit("corpus").alias("side"), F.col("id").alias("row_id"), "content"
    )
    gold_side = restrict_to_labelled(gold, corpus).select(
        F.lit("gold").alias("side"), F.col("gold_id").alias("row_id"), "content"
    )
    return corpus_side.unionByName(gold_side)


def dedup_first(df: DataFrame, key: str = "content", order: str = "id", keep: list[str] | None = None) -> DataFrame:
    """One row per distinct ``key`` (nulls form one group): the lowest ``order`` row, with ``copies``."""
    cols = [c for c in (keep or df.columns) if c != key]
    payload = F.struct(*[F.col(c) for c in cols], F.col(key).alias("_key"))
    return (
        df.groupBy(text_key(key).alias("_h"))
        .agg(F.min_by(payload, F.col(order)).alias("_p"), F.count("*").alias("copies"))
        .select(*[F.col(f"_p.{c}").alias(c) for c in cols], F.col("_p._key").alias(key), "copies")
    )


def align_gold(corpus: DataFrame, gold: DataFrame) -> DataFrame:
    """Pairs (id, gold_id, target) of corpus and labelled rows with the same content.

    Each side keeps one row per content (lowest id, lowest gold_id) first.
    """
    c = corpus.groupBy(text_key("content").alias("_c")).agg(F.min("id").alias("id"))
    g = gold.groupBy(text_key("content").alias("_g")).agg(
        F.min_by(F.struct("gold_id", "target"), F.col("gold_id")).alias("_p")
    )
    return c.join(g, c["_c"].eqNullSafe(g["_g"])).select("id", "_p.gold_id", "_p.target")


def alignment_check(corpus: DataFrame, gold: DataFrame) -> DataFrame:
    """Counts of distinct contents on both sides, only in the corpus and only in the labelled set."""
    c = _distinct_keys(corpus, "content").withColumn("_in_c", F.lit(True))
    g = _distinct_keys(gold, "content").withColumnRenamed("_key", "_gkey").withColumn("_in_g", F.lit(True))
    both = c.join(g, c["_key"].eqNullSafe(g["_gkey"]), "full_outer")
    counts = both.agg(
        F.count_if(F.col("_in_c") & F.col("_in_g")).alias("matched"),
        F.count_if(F.col("_in_c") & F.col("_in_g").isNull()).alias("corpus_only"),
        F.count_if(F.col("_in_c").isNull() & F.col("_in_g")).alias("gold_only"),
    )
    return counts.withColumn("aligned", F.col("gold_only") == 0)


def sort_by_content(corpus: DataFrame) -> DataFrame:
    """Position of every article by content in code-point order, nulls last, ties by id."""
    return global_position(
        corpus.select("id", "content"),
        [F.col("content").asc_nulls_last(), F.col("id").asc()],
        name="pos",
    ).select("id", "content", "pos")


def valid_gold(gold: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Labelled rows whose target is exactly one of the categories, as typed."""
    return gold.where(F.col("target").isin(list(labels)))


def quarantine_gold(gold: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Rejected labelled rows with their reason: ``null_target`` or ``unknown_target``."""
    reason = F.when(F.col("target").isNull(), "null_target").otherwise("unknown_target")
    return gold.where(F.col("target").isNull() | ~F.col("target").isin(list(labels))).withColumn("reason", reason)


def gold_clean_counts(gold: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Rows kept and rejected by reason."""
    status = (
        F.when(F.col("target").isNull(), "null_target")
        .when(F.col("target").isin(list(labels)), "kept")
        .otherwise("unknown_target")
    )
    return gold.groupBy(status.alias("status")).count()


def gold_conflicts(gold: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Contents labelled with two or more different categories."""
    return (
        valid_gold(gold, labels)
        .groupBy(text_key("content").alias("_h"))
        .agg(F.any_value("content").alias("content"), F.array_sort(F.collect_set("target")).alias("labels"),
             F.count("*").alias("n_rows"))
        .where(F.size("labels") >= 2)
        .drop("_h")
    )


def train_test_split(df: DataFrame, key: str = "gold_id", seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``split`` column: the ceil(fraction * n) rows with the smallest seeded MD5 of the key are 'test'."""
    n = df.count()
    k = math.ceil(test_fraction * n - 1e-9)
    hashed = df.withColumn("_h", seeded_md5(seed, key))
    flagged = flag_smallest(hashed, "_h", key, k)
    return flagged.withColumn("split", F.when(F.col("_selected"), "test").otherwise("train")).drop("_h", "_selected")


def encode_labels(gold: DataFrame, labels: tuple[str, ...] = LABELS) -> tuple[DataFrame, list[str]]:
    """Valid rows with ``label`` = index of the target among the sorted targets present."""
    valid = valid_gold(gold, labels)
    present = sorted(r[0] for r in valid.select("target").distinct().collect())
    index = F.create_map(*[x for i, t in enumerate(present) for x in (F.lit(t), F.lit(i))])
    return valid.withColumn("label", F.try_element_at(index, F.col("target")).cast("int")), present


def map_labels(gold: DataFrame, themes: DataFrame) -> DataFrame:
    """Theme code of each labelled row's target (exact match), null for anything else."""
    codes = themes.select(F.col("theme").alias("_theme"), F.col("code"))
    if codes.count() <= MAX_BROADCAST_THEMES:
        codes = F.broadcast(codes)
    return gold.join(codes, gold["target"] == codes["_theme"], "left").select("gold_id", "target", "code")


def class_counts(gold: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Valid labelled rows per category and each category's share."""
    counts = valid_gold(gold, labels).groupBy("target").agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.withColumn("share", F.col("rows") / F.lit(total))
