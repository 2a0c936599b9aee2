"""Whitens embedding vectors: uncorrelated components of unit variance, from an exact covariance.

Vectors become whole numbers, and their cross-products are counted instead of multiplied.  The
bits of each dimension are packed across rows into machine words; the ones that two such bit
planes have in common, weighted by the places of the bits, sum up to the exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import stored, with_package

#: Rows whose bit planes are compared together.
PACKED_ROWS = 8192
#: A component with less than this share of the variance of the first has none but rounding errors.
NO_VARIANCE = 1e-12


def whole_numbers(vector: Column, scale: float, offset: int) -> Column:
    """floor(scale * c) + offset of each component; null for vectors that are null, empty or hold null or non-finite components."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """(bits * dimensions, words): bit b of dimension d across all rows, for whole numbers from 0 on."""
    bits = max(1, int(rows.max()).bit_length())
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), rows.dtype)
    padded[: len(rows)] = rows
    columns = np.ascontiguousarray(padded.T)
    planes = [np.packbits((columns >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(bits)]
    return np.concatenate(planes)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns, as Python integers."""
    n, width = rows.shape
    low = rows.min(0)
    shifted = rows - low
    planes = bit_planes(shifted)
    weights = np.array([1 << bit for bit in range(len(planes) // width)], dtype=object)
    products = np.zeros((width, width), dtype=object)
    for place, plane in enumerate(planes):
        ones = np.bitwise_count(planes & plane).sum(1, dtype=np.int64).reshape(-1, width)
        products[place % width] += weights[place // width] * (weights @ ones.astype(object))
    low, sums = low.astype(object), shifted.sum(0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


@dataclass
class Whitening:
    """Number and sums of the fitted vectors, and per component its axis, variance and share of all variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly.  Large means cancel before anything is multiplied."""
        means = [total // self.n for total in self.sums]
        rests = [total - self.n * mean for total, mean in zip(self.sums, means)]
        near = rows - np.array(means)
        if int(np.abs(near).max(initial=0)) * self.n >= 1 << 62:
            near = near.astype(object)
        return near * self.n - np.array(rests)

    def transform(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.axes / np.sqrt(self.variances)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on the vectors ``x`` of whole numbers; None if there are none.

    Each task returns one exact sum for each pair of dimensions.  A leading column of ones brings the number of rows and the sums along.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = _matrix(batch["x"])
            rows = np.hstack([np.ones((len(rows), 1), np.int64), rows])
            for start in range(0, len(rows), PACKED_ROWS):
                total = total + cross_products(rows[start : start + PACKED_ROWS])
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = distinct.mapInArrow(scatter, "i INT, j INT, total DECIMAL(38, 0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not sums:
        return None
    exact = {(row["i"], row["j"]): int(row["total"]) for row in sums}
    n, width = exact[0, 0], max(i for i, _ in exact)
    s = [exact[0, i] for i in range(1, width + 1)]
    covariance = np.empty((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * exact[i + 1, j + 1] - s[i] * s[j]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    chosen = [i for i in range(width - 1, -1, -1)[:components] if variances[i] > NO_VARIANCE * variances[-1]]
    return Whitening(n, s, axes[:, chosen], variances[chosen], variances[chosen] / np.trace(covariance))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            white = model.transform(model.centred(_matrix(batch["x"])))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    sums = distinct.mapInArrow(products, "place INT, total DOUBLE").groupBy("place").agg(F.sum("total").alias("total"))
    covariance = np.zeros(len(model.variances) ** 2)
    for row in sums.collect():
        covariance[row["place"]] = row["total"] / model.n
    return float(np.abs(covariance - np.eye(len(model.variances)).ravel()).max(initial=0))


def whiten(
    df: DataFrame, components: int = 16, scale: float = 64, offset: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row for each usable vector and component: id, ``component`` (from 1, by falling variance) and ``whitened``.

    Vectors are taken to steps of 1 / ``scale`` and must have one width.  The model is fitted on each distinct vector
    once, so that copies do not weigh more.  Null or empty vectors, and those with null or non-finite components, take no
    part; repeated rows stay, other columns are ignored, and an empty table gives an empty result.  Components without
    variance are left out.  Further columns: ``n`` (fitted vectors), ``deviation`` (sum over dimensions of the squared
    distance from the mean, times n * n, exact), ``explained`` (share of all variance) and ``identity_error`` (see there).
    """
    rows = with_package(df).select(F.col(id_col), whole_numbers(F.col(vector_col), scale, offset).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    if model is None:
        model = Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))

    def apply(vectors: pd.Series) -> pd.DataFrame:
        centred = model.centred(np.vstack(vectors)) if len(vectors) else np.empty((0, 1), np.int64)
        if int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 1 << 63:
            centred = centred.astype(object)
        squares = pd.Series([Decimal(int(total)) for total in (centred * centred).sum(1)], dtype=object)
        white = model.transform(centred) if len(vectors) else []
        return pd.DataFrame({"deviation": squares, "values": pd.Series(list(white), dtype=object)})

    scored = rows.select(id_col, F.pandas_udf(apply, "deviation DECIMAL(38, 0), values ARRAY<DOUBLE>")("x").alias("_scored"))
    long = scored.select(id_col, F.col("_scored.deviation").alias("deviation"), F.posexplode("_scored.values").alias("_place", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return long.select(
        id_col,
        (F.col("_place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("_place")).alias("explained"),
        F.lit(identity_error(distinct, model) if model.n else 0.0).alias("identity_error"),
    )
