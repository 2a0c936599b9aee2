"""Text and vector features: TF-IDF, standardisation, unit length, PCA.

Vectors stay packed as ``array<double>``; arithmetic on them is JVM
higher-order functions against small literal arrays (a model of d numbers
per row of the model).  Fitted state is small (d means and deviations, a
d x 2 projection) and is saved as a one-row Parquet table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.functions.text import tfidf_terms
from newsprism.operators.wide_pca import leading_axes
from newsprism.workspace import materialize

#: Dimensions up to which the covariance matrix is computed, 8 MB in each task.
WIDE = 1024


def _lit_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


# ---------------------------------------------------------------- TF-IDF


def tfidf(docs: DataFrame, id_col: str = "id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Long-form TF-IDF ``(id, term, weight)`` and the vocabulary ``(term, df, idf)``.

    tf is the raw count, idf = ln((1 + n) / (1 + df)) + 1 and each document's
    weights are divided by their Euclidean norm.  Term frequencies and
    document frequencies are partial aggregations; the vocabulary join is an
    equi-join AQE can broadcast or split when one term is in every document.
    The norm is a window per document, whose size is the document's distinct
    terms.
    """
    n = docs.count()
    terms = docs.select(F.col(id_col).alias("id"), F.explode(tfidf_terms(text_col)).alias("term"))
    tf = terms.groupBy("id", "term").agg(F.count("*").alias("tf"))
    vocab = tf.groupBy("term").agg(F.count("*").alias("df")).withColumn(
        "idf", F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    )
    raw = tf.join(vocab.select("term", "idf"), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("id")))
    weights = raw.select(F.col("id").alias(id_col), "term", (F.col("_w") / norm).alias("weight"))
    return weights, vocab


# ---------------------------------------------------------------- scaling


@dataclass
class Scaler:
    """Per-dimension mean and population standard deviation."""

    mean: list[float]
    sd: list[float]
    n: int

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            [(self.mean, self.sd, self.n)], "mean ARRAY<DOUBLE>, sd ARRAY<DOUBLE>, n BIGINT"
        ).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Scaler":
        row = spark.read.parquet(path).first()
        return Scaler(list(row["mean"]), list(row["sd"]), int(row["n"]))

    def transform(self, df: DataFrame, in_col: str = "vector", out_col: str = "z") -> DataFrame:
        """z[d] = (x[d] - mean[d]) / sd[d], and 0 where sd[d] is 0."""
        mean, inv = _lit_array(self.mean), _lit_array([0.0 if s == 0 else 1.0 / s for s in self.sd])
        z = F.zip_with(
            F.zip_with(F.col(in_col), mean, lambda x, m: x - m), inv, lambda c, i: c * i
        )
        return df.withColumn(out_col, z)


def fit_scaler(df: DataFrame, in_col: str = "vector") -> Scaler:
    """Fit mean and population deviation in one pass (``Summarizer``)."""
    stats = df.select(
        Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(F.col(in_col))).alias("s")
    ).first()["s"]
    n = int(stats["count"])
    if n == 0:
        raise ValueError("cannot fit a scaler on no rows")
    mean = stats["mean"].toArray()
    var = stats["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
    sd = np.sqrt(np.maximum(var, 0.0))
    return Scaler(mean.tolist(), sd.tolist(), n)


def l2_normalize(df: DataFrame, in_col: str = "vector", out_col: str = "vector") -> DataFrame:
    """Each vector divided by its Euclidean norm; an all-zero vector stays zero."""
    norm = F.col("_norm")
    scaled = F.transform(F.col(in_col), lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))
    # The norm is a column of its own, so that it is computed once for a row and not for each element.
    return df.withColumn("_norm", F.sqrt(dot(F.col(in_col), F.col(in_col)))).withColumn(out_col, scaled).drop("_norm")


# ---------------------------------------------------------------- PCA


@dataclass
class Projection:
    """Principal axes (unit, largest entry positive), the centre and explained-variance ratios."""

    components: list[list[float]]
    mean: list[float]
    ratios: list[float | None]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            [(self.components, self.mean, self.ratios)],
            "components ARRAY<ARRAY<DOUBLE>>, mean ARRAY<DOUBLE>, ratios ARRAY<DOUBLE>",
        ).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Projection":
        row = spark.read.parquet(path).first()
        return Projection([list(c) for c in row["components"]], list(row["mean"]), list(row["ratios"]))

    def transform(self, df: DataFrame, in_col: str = "z", prefix: str = "pc") -> DataFrame:
        centred = F.zip_with(F.col(in_col), _lit_array(self.mean), lambda x, m: x - m)
        out = df.withColumn("_centred", centred)
        for i, comp in enumerate(self.components):
            out = out.withColumn(f"{prefix}{i + 1}", dot(F.col("_centred"), _lit_array(comp)))
        return out.drop("_centred")


def fit_pca(df: DataFrame, k: int = 2, in_col: str = "z") -> Projection:
    """Top-k principal axes of the covariance matrix.

    Up to ``WIDE`` dimensions one pass computes the matrix; wider vectors take a few passes
    without it and give the same axes within ``wide_pca.leading_axes``' tolerance.
    """
    vec = df.select(array_to_vector(F.col(in_col)).alias("v"))
    stats = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")).first()["s"]
    mean = stats["mean"].toArray()
    if len(mean) > WIDE:
        values, axes = leading_axes(materialize(df.select(in_col)), in_col, mean, stats["count"], k)
        total = stats["variance"].toArray().sum()
        shares = values / total if total else np.full(len(values), np.nan)
    else:
        model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
        axes, shares = model.pc.toArray(), model.explainedVariance.toArray()
    comps = [(-u if u[np.argmax(np.abs(u))] < 0 else u).tolist() for u in axes.T]
    return Projection(comps, mean.tolist(), [None if np.isnan(r) else float(r) for r in shares])


def as_vector(df: DataFrame, in_col: str, out_col: str) -> DataFrame:
    return df.withColumn(out_col, array_to_vector(F.col(in_col)))


def as_array(df: DataFrame, in_col: str, out_col: str) -> DataFrame:
    return df.withColumn(out_col, vector_to_array(F.col(in_col)))
