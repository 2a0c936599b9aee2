"""Packing of tokenised documents into sequences of bounded length with little padding.

A document is cut into full windows and one rest.  Full windows are sequences as they are; the
rests are packed by a plan made from the histogram of their lengths alone: combinations of two
or three lengths that fill a window exactly are enumerated, non-negative least squares finds how
often to repeat each one to use up the histogram, the counts are rounded, and what remains is
packed greedily.  The plan's size depends on the window, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import TEXTS_AT_ONCE
from newsprism.llm.common import stored, with_package
from newsprism.llm.tokenizer import ByteTokenizer

#: Combinations of three lengths that are tried at most; longer windows use a coarser grid of them.
TRIPLES = 100_000
ROUNDS = 100
#: What describes a piece.
COLUMNS = ["id", "start", "length", "ids_crc32", "doc_tokens"]


def combinations(window: int) -> np.ndarray:
    """Rows of three lengths that sum to ``window``, in ascending order; zero stands for no piece."""
    pairs = np.arange(1, window // 2 + 1)
    stride = max(1, int(np.ceil(np.sqrt(window**2 / 12 / TRIPLES))))
    a, b = (x.ravel() for x in np.meshgrid(*[np.arange(stride, window // 2 + 1, stride)] * 2, indexing="ij"))
    c = window - a - b
    use = (a <= b) & (b <= c)
    return np.concatenate([np.stack([0 * pairs, pairs, window - pairs], 1), np.stack([a, b, c], 1)[use]])


def repeat_counts(lengths: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that their lengths add up to the histogram.

    Multiplicative updates keep every count at zero or more.
    """
    known = histogram.astype(float)
    known[0] = 0
    gather = lambda x: x[lengths].sum(1)
    wanted = gather(known)
    counts = np.where(wanted > 0, known[lengths].min(1, where=lengths > 0, initial=np.inf), 0.0) / max(1, len(lengths) / len(known))
    for _ in range(ROUNDS):
        used = np.bincount(lengths.ravel(), np.repeat(counts, lengths.shape[1]), len(known))
        used[0] = 0
        counts *= wanted / np.maximum(gather(used), 1e-12)
    return counts


def packing_plan(histogram: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go: ``histogram[n]`` pieces have length n, up to the window.

    A row says that the pieces of ``length`` numbered from ``first`` on, ``times`` of them, go to
    the sequences from ``sequence`` on, one in each, at ``offset``.
    """
    window = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    rows, taken, sequences = [], np.zeros(window + 1, np.int64), 0

    def use(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], times, sequences, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        sequences += times

    shapes = combinations(window)
    if left.any() and len(shapes):
        counts = np.rint(repeat_counts(shapes, left)).astype(np.int64)
        for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
            lengths = [n for n in shapes[i].tolist() if n]
            if times := min(counts[i], *(left[n] // lengths.count(n) for n in lengths)):
                use(lengths, int(times))
    while len(there := np.flatnonzero(left)):
        lengths, room = [], window
        for n in there[::-1].tolist():
            fit = min(int(left[n]), room // n)
            lengths += [n] * fit
            room -= n * fit
        use(lengths, min(int(left[n]) // lengths.count(n) for n in set(lengths)))
    return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"]).astype("int64")


def _pieces(rank_file: bytes, window: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(rank_file)
        met = [0] * (window + 1)
        for batch in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            row, start, length, crc, tokens, within, held = [], [], [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    n = len(piece) // 4
                    row.append(i)
                    start.append(at // 4)
                    length.append(n)
                    crc.append(crc32(piece))
                    tokens.append(len(ids) // 4)
                    within.append(met[n])
                    met[n] += 1
                if with_ids:
                    held.append(ids)
            counts = [pa.array(x, pa.int64()) for x in (start, length, crc, tokens, within)]
            columns = dict(zip([*COLUMNS, "within"], [batch.column("id").take(pa.array(row, pa.int64())), *counts]))
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(np.frombuffer(b"".join(held), "<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def token_pieces(docs: DataFrame, rank_file: bytes, window: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """``COLUMNS``, ``within`` and, if asked for, ``ids``: each document's ids and ``end_id``, cut at multiples of ``window``.

    ``within`` counts the pieces of equal length before this one in its partition.
    """
    schema = ", ".join(f"{c} bigint" for c in [*COLUMNS, "within"]) + (", ids array<int>" if with_ids else "")
    return docs.select("id", "text").mapInArrow(_pieces(rank_file, window, end_id, with_ids), schema)


def _numbered(rests: DataFrame) -> DataFrame:
    """``rests`` with ``number``: a count from 0 within each length.

    A piece's count within its partition is added to the totals of the partitions before it.  These are sent to
    all tasks, some kilobytes for each partition, so that the pieces and their ids stay where they are.
    """
    totals = rests.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("part", F.struct("length", F.coalesce(before, F.lit(0)).alias("n")).alias("entry"))
    offsets = totals.groupBy("part").agg(F.map_from_entries(F.collect_list("entry")).alias("before"))
    return rests.join(F.broadcast(offsets), "part").withColumn("number", F.col("within") + F.col("before")[F.col("length")]).drop("within", "before")


def _placed(plan: pd.DataFrame):
    plan = plan.sort_values(["length", "first"], ignore_index=True)
    length, first, sequence, offset = (plan[c].to_numpy() for c in ("length", "first", "sequence", "offset"))
    key = length << 40 | first

    @F.pandas_udf("sequence bigint, offset bigint")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, lengths.to_numpy() << 40 | numbers.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence": sequence[at] + numbers.to_numpy() - first[at], "offset": offset[at]})

    return place


def pack(docs: DataFrame, rank_file: bytes, window: int = 1024, end_id: int = 0, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    ``start`` and ``length`` cut the piece out of the document's ``doc_tokens`` ids (the text's
    and ``end_id``), ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit
    numbers, and ``offset`` is its place in ``sequence_id``, which holds at most ``window`` ids.
    ``with_ids`` adds the piece's ``ids``, so that a sequence is its pieces' ids in order of ``offset``.
    ``rank_file`` holds the tokeniser's ranks, a base64 token and its number in each line.

    Null and empty texts are documents of ``end_id`` alone.  Repeated rows are packed one by one,
    ids may be null, other columns are ignored, and an empty table gives an empty result.
    """
    slim = with_package(docs).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    pieces = token_pieces(slim, rank_file, window, end_id, with_ids)
    pieces = stored(pieces.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "token-pieces")
    rests = pieces.where(F.col("length") < window)
    histogram = np.zeros(window + 1, np.int64)
    for row in rests.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan = packing_plan(histogram)
    sequences = int((plan["sequence"] + plan["times"]).max()) if len(plan) else 0
    columns = [*COLUMNS, *(["ids"] if with_ids else [])]
    packed = _numbered(rests).select(*columns, _placed(plan)("length", "number").alias("to")).select(*columns, "to.sequence", "to.offset")
    whole = pieces.where(F.col("length") == window).select(*columns, (F.col("row") + sequences).alias("sequence"), F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(whole).withColumnsRenamed({"id": id_col, "sequence": "sequence_id"}).select(id_col, *columns[1:], "sequence_id", "offset")
