"""Embedding vectors stored as list text by the embedding service.

Parsing is a JVM regex check followed by ``split`` and casts, so a cut-off
or damaged text gives null instead of failing the job.  The current vector
of an article is the usable ``ev-3`` row of the same post and version,
latest ``embedded_at`` first, then greatest ``vector_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_MODEL = "ev-3"
# Expected widths of the service's models.
MODEL_WIDTHS = {"ev-3": 64, "ev-2": 32}

_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_BRACKETS = r"(?s)^\s*\[(.*)\]\s*$"


def parse_vector_text(col) -> F.Column:
    """``'[0.1, -2e-05, 3]'`` to ``array<double>``; ``'[]'`` to an empty array; anything else to null.

    Each number is checked by itself, so vectors may be of any width.
    """
    c = F.col(col) if isinstance(col, str) else col
    inner = F.regexp_extract(c, _BRACKETS, 1)
    parts = F.split(inner, ",", -1)
    return (
        F.when(~c.rlike(_BRACKETS), F.lit(None).cast("array<double>"))
        .when(inner.rlike(r"^\s*$"), F.array().cast("array<double>"))
        .when(F.forall(parts, lambda x: x.rlike(rf"^\s*{_NUMBER}\s*$")), F.transform(parts, lambda x: F.regexp_replace(x, r"\s", "").cast("double")))
    )


def parse_vectors(post_vectors: DataFrame) -> DataFrame:
    """Every stored row with its parsed vector and width (null for failed or damaged text)."""
    return (
        post_vectors.withColumn("vector", parse_vector_text("embedding"))
        .select("vector_id", "post_id", "model", "vector", F.size("vector").alias("_n"), "modified",
                "embedded_at", "embedding", "error")
        .withColumn("dims", F.when(F.col("vector").isNotNull(), F.col("_n")).cast("int"))
        .drop("_n")
    )


def vector_quality_report(post_vectors: DataFrame) -> DataFrame:
    """Per model: rows, failed, malformed, wrong width, usable and posts with a usable vector."""
    parsed = parse_vectors(post_vectors)
    expected = F.create_map(*[x for m, w in MODEL_WIDTHS.items() for x in (F.lit(m), F.lit(w))])
    width = F.try_element_at(expected, F.col("model"))
    failed = F.col("embedding").isNull()
    malformed = F.col("embedding").isNotNull() & F.col("vector").isNull()
    wrong = F.col("vector").isNotNull() & (width.isNull() | (F.col("dims") != width))
    usable = ~failed & ~malformed & ~wrong
    return parsed.groupBy("model").agg(
        F.count("*").alias("rows"),
        F.count_if(failed).alias("failed"),
        F.count_if(malformed).alias("malformed"),
        F.count_if(wrong).alias("wrong_width"),
        F.count_if(usable).alias("usable"),
        F.countDistinct(F.when(usable, F.col("post_id"))).alias("posts"),
    )


def usable_vectors(post_vectors: DataFrame, model: str = CURRENT_MODEL, width: int | None = None) -> DataFrame:
    """Parsed rows of one model whose vector has the model's width."""
    width = width or MODEL_WIDTHS.get(model)
    parsed = parse_vectors(post_vectors.where(F.col("model") == model))
    return parsed.where(F.col("dims") == width)


def latest_vector_per_version(post_vectors: DataFrame, model: str = CURRENT_MODEL) -> DataFrame:
    """One usable vector per (post_id, modified): latest embedded_at, then greatest vector_id."""
    usable = usable_vectors(post_vectors, model)
    return usable.groupBy("post_id", "modified").agg(
        F.max_by(F.col("vector"), F.struct("embedded_at", "vector_id")).alias("vector")
    )


def current_vectors(articles: DataFrame, post_vectors: DataFrame, model: str = CURRENT_MODEL) -> DataFrame:
    """Articles (with ``id`` and ``modified``) joined to the vector of their current version."""
    vecs = latest_vector_per_version(post_vectors, model).withColumnRenamed("post_id", "id")
    return articles.join(vecs, ["id", "modified"])
