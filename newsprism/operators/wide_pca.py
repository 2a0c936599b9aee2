"""Principal axes of wide vectors without their covariance matrix.

A few random directions are multiplied by the covariance, which takes one pass over the rows and
moves only as many numbers for each dimension as there are directions.  The products are the next
directions, and the best axes within all directions so far soon equal the principal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.session import ship_package

#: Directions in a pass beyond the axes asked for.
SPARE = 10


def _scatter(rows: DataFrame, in_col: str, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The centred rows' scatter matrix times ``directions``, summed over the tasks by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(directions)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean
            total += x.T @ (x @ directions)
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(np.arange(len(total)), pa.int32()), "part": pa.array(list(total), pa.list_(pa.float64()))})

    parts = rows.select(in_col).mapInArrow(run, "dimension INT, part ARRAY<DOUBLE>")
    sums = parts.groupBy("dimension").agg(F.array(*(F.sum(F.col("part")[i]) for i in range(directions.shape[1]))).alias("total"))
    return np.array([r["total"] for r in sorted(sums.collect(), key=lambda r: r["dimension"])])


def leading_axes(rows: DataFrame, in_col: str, mean: np.ndarray, n: int, k: int, tolerance: float = 1e-7, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the covariance of ``n`` rows (divisor n - 1) and their axes as columns.

    For each axis a with value v, the covariance C has |C a - v a| <= ``tolerance`` times the
    largest value, so that v is off by no more than that.
    """
    ship_package(rows.sparkSession)
    width = len(mean)
    new = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(width, k + SPARE))))[0]
    basis = image = np.empty((width, 0))
    while True:
        product = _scatter(rows, in_col, mean, new) / max(1, n - 1)
        basis, image = np.hstack([basis, new]), np.hstack([image, product])
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1][:k], turn[:, ::-1][:, :k]
        axes = basis @ turn
        if np.linalg.norm(image @ turn - axes * values, axis=0).max() <= tolerance * abs(values[0]):
            return values, axes
        for _ in range(2):
            product = product - basis @ (basis.T @ product)
        new, size = np.linalg.qr(product)
        new = new[:, np.abs(np.diag(size)) > 1e-12 * abs(values[0])][:, : width - basis.shape[1]]
        if not new.shape[1]:
            return values, axes
