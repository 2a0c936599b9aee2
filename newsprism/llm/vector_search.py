"""Exact top-k search by inner product, pruned by segment statistics at several resolutions.

Cut two vectors into segments of length L with means m and deviations s.  Their squared
distance is at least the sum over segments of L * ((m1 - m2)^2 + (s1 - s2)^2), which grows
towards the true distance as segments get shorter.  As 2 * <a, b> = |a|^2 + |b|^2 - |a - b|^2,
each lower bound of the distance is an upper bound of the inner product.  From coarse to fine
segments, each query drops the candidates whose bound stays below its k-th best score so far;
before that, the most promising ones are scored, so that the bar is high early.  Exact scores are
computed for no others but these and the survivors of the finest segments.

Inner products don't change if all vectors are rotated alike.  The bounds are taken after a
rotation that puts what varies most into the segments' means, where nothing of it is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.common import stored, with_package

#: Bytes of the vectors in a block of queries or candidates; they bound a task's memory.
QUERY_BYTES, CANDIDATE_BYTES = 1 << 25, 1 << 24
#: Queries compared at once, and candidates that each of them scores at each resolution to raise its bar.
_QUERIES, _PROBES = 64, 16
#: Inner products up to this size are exact in 64-bit floating point.
_EXACT = 2.0**52


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as BIGINT; null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that inner products of rows bound those of the vectors."""
    parts = vectors.reshape(len(vectors), segments, -1)
    return np.concatenate([parts.mean(2), parts.std(2)], 1) * np.sqrt(parts.shape[2])


def strongest_in_means(vectors: np.ndarray) -> np.ndarray:
    """A rotation after which the means of n segments hold the n strongest principal components, for each power of two n."""
    haar = np.ones((1, 1))
    while len(haar) < vectors.shape[1]:
        haar = np.vstack([np.kron(haar, [1, 1]), np.kron(np.eye(len(haar)), [1, -1])]) / np.sqrt(2)
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1] @ haar


def _resolutions(width: int) -> list[int]:
    """1, 4, 16 ... segments, and at last segments of two components."""
    return sorted({n for n in (4**i for i in range(16)) if n * 2 <= width} | ({width // 2} if width > 1 else set()))


def top_k(queries: np.ndarray, query_row: np.ndarray, vectors: np.ndarray, row: np.ndarray, k: int, counts: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query place, candidate place, score) of each query's k best candidates; ties go to the earlier candidate.

    Rows are equally long integer vectors.  A candidate whose ``row`` equals the query's is the
    query itself and is left out.  ``counts`` receives how many exact scores each query took.
    """
    width = 1 << max(0, int(queries.shape[1]) - 1).bit_length()
    q, c = (np.pad(x.astype(np.float64), ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    norm = np.linalg.norm(q, axis=1).max(initial=0) * np.linalg.norm(c, axis=1).max(initial=0)
    slack = 1e-9 * norm
    turn = strongest_in_means(c)
    turned = q @ turn, c @ turn
    levels = [[segment_statistics(x, n) for x in turned] for n in _resolutions(width)]
    exact = (lambda i, at: (c[at] @ q[i]).astype(np.int64)) if norm < _EXACT else (lambda i, at: vectors[at] @ queries[i])
    probes = max(k, _PROBES)

    for start in range(0, len(q), _QUERIES):
        mine = range(start, min(start + _QUERIES, len(q)))
        left = [np.flatnonzero(row != query_row[i]) for i in mine]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in mine]

        def score(n: int, at: np.ndarray) -> None:
            """Compute the exact scores of candidates ``at`` and keep the best of all so far."""
            places, scores = (np.concatenate(x) for x in zip(found[n], (at, exact(mine[n], at))))
            best = np.lexsort((places, -scores))[:k]
            found[n] = places[best], scores[best]
            if counts is not None:
                counts[mine[n]] += len(at)

        for ours, theirs in levels:
            bounds = ours[start : mine.stop] @ theirs.T + slack
            for n, at in enumerate(left):
                bound = bounds[n, at]
                if len(at) > probes:
                    first = np.argpartition(-bound, probes)[:probes]
                    score(n, at[first])
                    rest = bound >= found[n][1][-1]
                    rest[first] = False
                    left[n] = at[rest]
        for n, at in enumerate(left):
            score(n, at)
            yield np.full(len(found[n][0]), mine[n]), *found[n]


def _searched(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values(["id", "row"], ignore_index=True)
        if queries.empty or candidates.empty:
            return pd.DataFrame({"row": [], "id": [], "found": [], "score": []}).astype("int64")
        q, c = np.stack(queries["vector"]), np.stack(candidates["vector"])
        parts = [np.concatenate(x) for x in zip(*top_k(q, queries["row"].to_numpy(), c, candidates["row"].to_numpy(), k))]
        asked = queries.iloc[parts[0]]
        return pd.DataFrame({"row": asked["row"].to_numpy(), "id": asked["id"].to_numpy(), "found": candidates["id"].to_numpy()[parts[1]], "score": parts[2]})

    return run


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(row, id, found, score, rank): the ``k`` best rows of ``vectors`` for each row of ``queries``.

    Both have ``row`` (unique), ``id`` and ``vector`` (integers); only vectors of equal length
    are compared.  Each block of queries meets each block of candidates in one task, and the
    best of the blocks are then ranked: nothing is broadcast and no task grows with the tables.
    """
    size = F.size("vector").alias("width")
    blocks = lambda df, limit: -(-df.agg(F.count("*") * F.max(8 * F.size("vector"))).first()[0] // limit) if not df.isEmpty() else 0
    held = max(1, blocks(vectors, CANDIDATE_BYTES))
    # Few candidates stay together, as more of them set a higher bar; the queries are then spread instead.
    asked = max(blocks(queries, QUERY_BYTES), -(-vectors.sparkSession.sparkContext.defaultParallelism // held))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(max(1, n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    left = queries.select("row", "id", "vector", size, block(asked).alias("asked"), every(held).alias("held"))
    right = vectors.select("row", "id", "vector", size, every(asked).alias("asked"), block(held).alias("held"))
    keys = ("width", "asked", "held")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_searched(k), "row bigint, id bigint, found bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_by_inner_product(table: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of each row whose id ``every`` divides.

    Vectors are quantised to floor(256 * x) and scored by integer inner product; ties go to the
    smaller id.  Every other row is a candidate, also one that repeats the query's id.  Rows
    whose id is null, or whose vector is null or holds null, NaN or infinite components, take no
    part.  Queries without a partner give no row, nor does an empty table; other columns are ignored.
    """
    rows = with_package(table).select(F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col)).alias("vector"))
    rows = stored(rows.where("id is not null and vector is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    found = search(rows.where(F.col("id") % every == 0), rows, k)
    return found.select(F.col("id").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("found").alias("vec_id"), "score")
