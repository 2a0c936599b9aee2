"""k-means clustering, cluster assignment, silhouettes and cluster samples.

``lloyd`` runs many k-means starts at once: every round is one pass over
the cached points in which each task computes, per start and cluster, the
member count, the coordinate sums and the squared error, and Spark adds
those partial results up.  Only starts x k centres ever reach the driver,
so 30 random starts cost one data pass per round instead of thirty.

Cluster numbers are made canonical by numbering clusters in ascending
order of their lowest member id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.functions.hashing import seeded_md5, smallest_per_group
from newsprism.operators.features import squared_distance
from newsprism.workspace import materialize

SAMPLE_SEED = 43
# The themes in the order in which the naming question lists them.
PROMPT_THEMES = ["Informes", "Ciências", "Eventos", "Vagas"]
SAMPLE_SIZE = 5


def _lit_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


# ---------------------------------------------------------------- assignment


def nearest_centre(col: Column | str, centres: list[list[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance); ties go to the lowest index."""
    c = F.col(col) if isinstance(col, str) else col
    d2 = F.array(*[squared_distance(c, _lit_array(v)) for v in centres])
    best = F.array_min(d2)
    return (F.array_position(d2, best) - 1).cast("int"), best


def assign(df: DataFrame, centres: list[list[float]], labels: list[int] | None = None,
           in_col: str = "z", cluster_col: str = "cluster", distance_col: str | None = "distance") -> DataFrame:
    """Nearest of the given centres for every row (Euclidean; ties to the lowest label)."""
    labels = labels if labels is not None else list(range(len(centres)))
    order = sorted(range(len(centres)), key=lambda i: labels[i])
    idx, d2 = nearest_centre(in_col, [centres[i] for i in order])
    label = F.element_at(F.array(*[F.lit(int(labels[i])) for i in order]), idx + 1)
    out = df.withColumn(cluster_col, label.cast("int"))
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(d2))
    return out


# ---------------------------------------------------------------- Lloyd rounds


@dataclass
class LloydResult:
    centres: np.ndarray  # (starts, k, d)
    inertia: np.ndarray  # (starts,) squared error of the final assignment
    rounds: np.ndarray  # (starts,)


def _partial_sums(centres: np.ndarray, starts: list[int], in_col: str):
    k, d = centres.shape[1], centres.shape[2]

    def run(batches):
        counts = np.zeros((len(starts), k), dtype=np.int64)
        sums = np.zeros((len(starts), k, d))
        sse = np.zeros(len(starts))
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf[in_col].to_numpy()).astype(np.float64)
            for si in range(len(starts)):
                diff = x[:, None, :] - centres[si][None, :, :]
                d2 = np.einsum("mkd,mkd->mk", diff, diff)
                lab = np.argmin(d2, axis=1)
                sse[si] += d2[np.arange(len(x)), lab].sum()
                counts[si] += np.bincount(lab, minlength=k)
                np.add.at(sums[si], lab, x)
        rows = []
        for si, s in enumerate(starts):
            for j in range(k):
                rows.append((s, j, int(counts[si, j]), sums[si, j].tolist(), float(sse[si]) if j == 0 else 0.0))
        yield pd.DataFrame(rows, columns=["s", "j", "n", "total", "sse"])

    return run


_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("s", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.ArrayType(T.DoubleType())),
        T.StructField("sse", T.DoubleType()),
    ]
)


def lloyd(points: DataFrame, init: np.ndarray, max_rounds: int, tol: float, in_col: str = "z") -> LloydResult:
    """Assign-and-average rounds for every start until each start's centres all move at most ``tol``.

    A centre with no members keeps its place.  ``points`` should be cached.
    """
    centres = np.array(init, dtype=np.float64)
    n_starts, k, d = centres.shape
    active = list(range(n_starts))
    rounds = np.zeros(n_starts, dtype=np.int64)
    inertia = np.full(n_starts, np.nan)
    data = points.select(in_col)
    while active:
        run = _partial_sums(centres[active], active, in_col)
        stats = (
            data.mapInPandas(run, _PARTIAL_SCHEMA)
            .groupBy("s", "j")
            .agg(
                F.sum("n").alias("n"),
                Summarizer.sum(array_to_vector(F.col("total"))).alias("total"),
                F.sum("sse").alias("sse"),
            )
            .collect()
        )
        new = centres.copy()
        sse = {}
        for r in stats:
            s, j, n = r["s"], r["j"], r["n"]
            sse[s] = sse.get(s, 0.0) + r["sse"]
            if n > 0:
                new[s, j] = r["total"].toArray() / n
        still = []
        for s in active:
            rounds[s] += 1
            inertia[s] = sse.get(s, 0.0)
            shift = np.sqrt(((new[s] - centres[s]) ** 2).sum(axis=1))
            if not (shift.max() <= tol or rounds[s] >= max_rounds):
                still.append(s)
        centres = new
        active = still
    return LloydResult(centres, inertia, rounds)


# ---------------------------------------------------------------- starts


def _distinct_prefix(vectors: list[list[float]], k: int) -> list[list[float]] | None:
    out, seen = [], set()
    for v in vectors:
        key = tuple(v)
        if key not in seen:
            seen.add(key)
            out.append(v)
            if len(out) == k:
                return out
    return None


def hashed_starts(points: DataFrame, k: int, seed: int, starts: int | None = None,
                  id_col: str = "id", in_col: str = "z") -> np.ndarray:
    """Initial centres: per start, the first k distinct vectors in seeded-MD5 order of the ids.

    With ``starts=None`` the hash is of ``'<seed>:<id>'`` (one start); otherwise
    start s ranks by ``'<seed>:<s>:<id>'``.  Only the candidate ids are
    collected; the candidate pool grows until k distinct vectors are found.
    """
    n = points.count()
    if n == 0:
        raise ValueError("no points to cluster")
    ids = points.select(id_col)
    if starts is None:
        keyed = ids.withColumn("s", F.lit(0)).withColumn("_h", seeded_md5(seed, id_col))
        n_starts = 1
    else:
        keyed = ids.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
        keyed = keyed.withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("s").cast("string"), F.col(id_col).cast("string"))))
        n_starts = starts
    result: dict[int, list[list[float]]] = {}
    pool = max(4 * k, 16)
    pending = list(range(n_starts))
    while pending:
        picks = smallest_per_group(keyed.where(F.col("s").isin(pending)), "s", "_h", id_col, pool)
        chosen = picks.join(points.select(id_col, in_col), id_col).select("s", "pick", in_col).collect()
        by_start: dict[int, list] = {}
        for r in sorted(chosen, key=lambda r: (r["s"], r["pick"])):
            by_start.setdefault(r["s"], []).append(list(r[in_col]))
        left = []
        for s in pending:
            got = _distinct_prefix(by_start.get(s, []), k)
            if got is not None:
                result[s] = got
            elif pool >= n:
                vecs = by_start.get(s, [])
                distinct = _distinct_prefix(vecs, len({tuple(v) for v in vecs})) or []
                result[s] = distinct + [distinct[-1]] * (k - len(distinct))
            else:
                left.append(s)
        pending = left
        pool *= 4
    return np.array([result[s] for s in range(n_starts)], dtype=np.float64)


# ---------------------------------------------------------------- fitting


@dataclass
class KMeansFit:
    centres: list[list[float]]  # indexed by canonical cluster number
    inertia: float
    start: int
    rounds: int

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(j, c) for j, c in enumerate(self.centres)]
        spark.createDataFrame(rows, "cluster INT, centre ARRAY<DOUBLE>").coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load_centres(spark: SparkSession, path: str) -> tuple[list[int], list[list[float]]]:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["cluster"])
        return [r["cluster"] for r in rows], [list(r["centre"]) for r in rows]


def canonical_labels(assigned: DataFrame, cluster_col: str = "cluster", id_col: str = "id") -> dict[int, int]:
    """Map raw cluster numbers to 0..k-1 by ascending lowest member id."""
    firsts = assigned.groupBy(cluster_col).agg(F.min(id_col).alias("_first")).collect()
    order = sorted(firsts, key=lambda r: r["_first"])
    return {r[cluster_col]: i for i, r in enumerate(order)}


def kmeans_multi_start(points: DataFrame, k: int, starts: int, seed: int, max_rounds: int = 500,
                       tol: float = 1e-10, id_col: str = "id", in_col: str = "z") -> tuple[DataFrame, KMeansFit]:
    """Best of ``starts`` random-row starts by inertia; canonical cluster numbers.

    Returns the assignment ``(id, cluster)`` and the fitted centres.
    """
    data = materialize(points.select(id_col, in_col)).persist()
    init = hashed_starts(data, k, seed, starts=starts, id_col=id_col, in_col=in_col)
    res = lloyd(data, init, max_rounds=max_rounds, tol=tol, in_col=in_col)
    best = int(np.nanargmin(res.inertia))
    raw = res.centres[best].tolist()
    assigned = assign(data, raw, in_col=in_col, distance_col=None)
    mapping = canonical_labels(assigned, id_col=id_col)
    used = sorted(mapping, key=lambda c: mapping[c])
    centres = [raw[c] for c in used]
    final = assign(data, centres, in_col=in_col, distance_col=None).select(id_col, "cluster")
    return final, KMeansFit(centres, float(res.inertia[best]), best, int(res.rounds[best]))


def lloyd_kmeans(points: DataFrame, k: int = 4, seed: int = 42, max_rounds: int = 300, tol: float = 1e-4,
                 id_col: str = "id", in_col: str = "z") -> tuple[DataFrame, list[list[float]]]:
    """Reproducible k-means: hashed seed rows, then rounds until every centre moves less than ``tol``."""
    data = materialize(points.select(id_col, in_col)).persist()
    init = hashed_starts(data, k, seed, starts=None, id_col=id_col, in_col=in_col)
    res = lloyd(data, init, max_rounds=max_rounds, tol=tol * (1 - 1e-12), in_col=in_col)
    centres = res.centres[0].tolist()
    return assign(data, centres, in_col=in_col, distance_col=None).select(id_col, "cluster"), centres


# ---------------------------------------------------------------- silhouette


#: Rows on each side of a tile of distances, which fits into a processor's cache.
_TILE = 512


def _euclidean(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pairwise Euclidean distances by one matrix product; those below a millionth of the vectors' lengths are 0."""
    nx, ny = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
    squares = x @ (-2 * y.T)
    squares += nx[:, None]
    squares += ny
    squares *= squares > 1e-12 * max(nx.max(), ny.max())
    return np.sqrt(squares, out=squares)


def _distance_sums(x: np.ndarray, y: np.ndarray, of_x: np.ndarray, of_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the sum of its distances to each cluster's rows in ``y``, and the other way round; ``of_x`` and ``of_y`` mark each row's cluster."""
    middle = x.mean(0)
    x, y = x - middle, y - middle
    sums_x, sums_y = np.zeros(of_x.shape), np.zeros(of_y.shape)
    for i in range(0, len(x), _TILE):
        for j in range(0, len(y), _TILE):
            rows, others = slice(i, i + _TILE), slice(j, j + _TILE)
            distances = _euclidean(x[rows], y[others])
            sums_x[rows] += distances @ of_y[others]
            sums_y[others] += distances.T @ of_x[rows]
    return sums_x, sums_y


def silhouette(df: DataFrame, in_col: str = "z", id_col: str = "id", cluster_col: str = "cluster",
               block_rows: int = 32_768) -> DataFrame:
    """Mean Euclidean silhouette over all rows: (rows, silhouette).

    Rows are hashed into blocks of about ``block_rows``.  Each pair of blocks is one co-grouped task, which computes
    every distance once and adds it to the sums of both rows, so no pair of rows is ever materialised.  The
    time grows with the square of the rows, a task's memory does not.
    Singletons score 0; with fewer than two clusters the score is null.
    """
    points = materialize(df.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64(id_col).alias("hash"), F.col(cluster_col).cast("int").alias("cluster"), F.col(in_col).cast("array<double>").alias("v")))
    sizes = {r["cluster"]: r["count"] for r in points.groupBy("cluster").count().orderBy("cluster").collect()}
    blocks = max(1, math.ceil(sum(sizes.values()) / block_rows))
    clusters = np.array(list(sizes), np.int64)
    block = F.pmod("hash", F.lit(blocks)).cast("int")
    placed = points.select("row", "cluster", "v", block.alias("block"))
    left = placed.withColumn("other", F.explode(F.sequence("block", F.lit(blocks - 1)))).withColumnsRenamed({"block": "i", "other": "j"})
    right = placed.where("block > 0").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("block") - 1))).withColumnsRenamed({"block": "j", "other": "i"})

    names = [f"s{c}" for c in range(len(clusters))]
    schema = pa.schema([("row", pa.int64()), ("own", pa.int32()), *((name, pa.float64()) for name in names)])

    def add_up(pair: tuple[pa.Scalar, ...], first: pa.Table, second: pa.Table) -> pa.Table:
        def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            rows = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            return rows, (table["cluster"].to_numpy()[:, None] == clusters).astype(float)

        alone = pair[0] == pair[1]
        if not len(first) or not (alone or len(second)):
            return schema.empty_table()
        (x, of_x), (y, of_y) = read(first), read(first if alone else second)
        sides = list(zip((first, second), _distance_sums(x, y, of_x, of_y)))[:1 if alone else 2]
        return pa.concat_tables(pa.table([table["row"], table["cluster"], *sums.T.copy()], schema=schema) for table, sums in sides)

    parts = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(add_up, ", ".join(["row BIGINT", "own INT", *(f"{name} DOUBLE" for name in names)]))
    sums = parts.groupBy("row", "own").agg(*[F.sum(name).alias(name) for name in names])
    own = [F.col("own") == F.lit(c) for c in sizes]
    a = F.coalesce(*[F.when(mine, F.col(name) / (size - 1) if size > 1 else F.lit(None)) for mine, name, size in zip(own, names, sizes.values())], F.lit(None).cast("double"))
    b = F.array_min(F.array(*[F.when(~mine, F.col(name) / size) for mine, name, size in zip(own, names, sizes.values())]).cast("array<double>"))
    scored = sums.select(a.alias("a"), b.alias("b"))
    s = F.when(F.col("a").isNull() | (F.greatest("a", "b") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    score = F.avg(s) if len(sizes) >= 2 else F.lit(None).cast("double")
    return scored.agg(F.count("*").alias("rows"), score.alias("silhouette"))


def hash_sample(df: DataFrame, size: int, seed: int = 0, id_col: str = "id") -> DataFrame:
    """The ``size`` rows with the smallest MD5 of ``'<seed>:<id>'`` (all rows if fewer)."""
    h = seeded_md5(seed, id_col)
    return df.withColumn("_h", h).orderBy("_h", id_col).limit(size).drop("_h")


# ---------------------------------------------------------------- samples and naming


def cluster_sample(assignment: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                   id_col: str = "id", cluster_col: str = "cluster") -> DataFrame:
    """Per cluster, the ``n`` rows with the smallest MD5 of ``'<seed>:<id>'``: (cluster, id, pick)."""
    hashed = assignment.select(cluster_col, id_col).withColumn("_h", seeded_md5(seed, id_col))
    picked = smallest_per_group(hashed, cluster_col, "_h", id_col, n)
    return picked.select(F.col(cluster_col).cast("int").alias("cluster"), id_col, F.col("pick").cast("int"))


def cluster_prompts(picks: DataFrame, readable: DataFrame, themes_in_prompt: list[str]) -> DataFrame:
    """Per cluster, the question asking which of the themes its sampled articles share."""
    listed = ", ".join(f'"{t}"' for t in themes_in_prompt[:-1]) + f' e "{themes_in_prompt[-1]}"'
    head = f"Entre os temas {listed}, qual deles as notícias abaixo tem em comum?\n\nNotícias:\n\"\"\"\n"
    tail = '\n"""\n\nTema:'
    joined = picks.join(readable.where(F.col("readable").isNotNull()), "id")
    grouped = joined.groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("pick", "readable"))).alias("_items")
    )
    body = F.array_join(F.transform("_items", lambda x: x["readable"]), "\n\n\n")
    empty = picks.select("cluster").distinct()
    return empty.join(grouped, "cluster", "left").select(
        "cluster", F.concat(F.lit(head), F.coalesce(body, F.lit("")), F.lit(tail)).alias("prompt")
    )


def majority_label(assignment: DataFrame, labelled: DataFrame, labels: tuple[str, ...],
                   id_col: str = "id", cluster_col: str = "cluster", target_col: str = "target") -> DataFrame:
    """Per cluster: most frequent valid label among labelled members (ties to the first by code point)."""
    valid = labelled.where(F.col(target_col).isin(list(labels))).select(id_col, target_col)
    members = assignment.select(id_col, cluster_col).join(valid, id_col, "left")
    votes = members.where(F.col(target_col).isNotNull()).groupBy(cluster_col, target_col).agg(F.count("*").alias("votes"))
    top = votes.groupBy(cluster_col).agg(F.max("votes").alias("_top"))
    winners = (
        votes.join(top, cluster_col)
        .where(F.col("votes") == F.col("_top"))
        .groupBy(cluster_col)
        .agg(F.min(target_col).alias("theme"), F.first("_top").alias("votes"))
    )
    totals = members.groupBy(cluster_col).agg(F.count(F.col(target_col)).alias("labelled"))
    return totals.join(winners, cluster_col, "left").select(
        F.col(cluster_col).cast("int").alias("cluster"), "theme",
        F.coalesce(F.col("votes"), F.lit(0)).cast("bigint").alias("votes"), "labelled",
    )


def plane_centres(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Mean (pc1, pc2) and member count of every cluster."""
    return df.groupBy(cluster_col).agg(
        F.avg("pc1").alias("x"), F.avg("pc2").alias("y"), F.count("*").alias("members")
    ).select(F.col(cluster_col).cast("int").alias("cluster"), "x", "y", "members")
