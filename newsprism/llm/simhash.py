"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where over half of the document's word shingles have it set in
their 64-bit hash.  All distinct fingerprints are compared exactly, in tiles: two fingerprints
within ``r`` bits have population counts within ``r`` of each other, so tiles further apart
than that never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import free_name, stored, with_package
from newsprism.llm.components import components, star_forest

HASH_SEED = 42
#: Fingerprints in a tile: the upper bound keeps a task's memory at a few MB, the lower one the tasks worth starting.
TILE_ROWS = (16_384, 262_144)
#: Shingles counted at once; 255 is what one byte can count.
_COUNTED = 255 * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(line, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle_words].tolist()]
        hashes = [digest(line[i:j], HASH_SEED) for i, j in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _COUNTED):
        bits = np.unpackbits(np.array(hashes[at : at + _COUNTED], "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255
        set_in += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        set_in += bits[whole:].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as BIGINT; a null text counts as an empty one.

    A-Z are lower-cased and words are parted by ASCII white space only.
    """

    @F.pandas_udf("bigint")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(x, shingle_words) for x in batch], dtype="int64")

    return run(F.coalesce(text, F.lit("")).cast("binary"))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``left`` and ``right`` (uint64) that differ in at most ``radius`` bits, in blocks.

    Both sides are cut into blocks of equal population counts in each 16-bit quarter; only
    blocks whose counts differ by ``radius`` or less in total can hold such a pair.
    """
    quarters = [
        np.bitwise_count(side[:, None] >> np.arange(0, 64, 16, dtype=np.uint64) & np.uint64(0xFFFF)).astype(np.int64) @ (32 ** np.arange(4)) for side in (left, right)
    ]
    near = [sum(d * 32**i for i, d in enumerate(x)) for x in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, x)) <= radius]
    blocks = []
    for side, code in zip((left, right), quarters):
        order = np.argsort(code, kind="stable")
        codes, first = np.unique(code[order], return_index=True)
        blocks.append(dict(zip(codes.tolist(), np.split(side[order], first[1:]))))
    for code, mine in blocks[0].items():
        theirs = [blocks[1][code + d] for d in near if code + d in blocks[1]]
        if not theirs:
            continue
        other = np.concatenate(theirs)
        for at in range(0, len(mine), step := max(1, (1 << 21) // len(other))):
            i, j = np.nonzero(np.bitwise_count(mine[at : at + step, None] ^ other) <= radius)
            yield mine[at + i], other[j]


def _linked(radius: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        """The links of a pair of tiles, reduced to stars so that a dense group stays small."""
        prints = tile["fp"].to_numpy().view(np.uint64)
        first = tile["first"].to_numpy()
        left, right = prints[first], prints[~first]
        a = b = np.empty(0, np.int64)
        waiting, held = [], 0

        def reduce(a, b):
            return star_forest(np.concatenate([a, *(x.view(np.int64) for x, _ in waiting)]), np.concatenate([b, *(y.view(np.int64) for _, y in waiting)]))

        for i, j in close_pairs(left, right if len(right) else left, radius):
            other = i != j
            waiting.append((i[other], j[other]))
            held += len(waiting[-1][0])
            if held > 1 << 20:
                a, b = reduce(a, b)
                waiting, held = [], 0
        a, b = reduce(a, b)
        return pd.DataFrame({"a": a, "b": b})

    return run


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` as pairs within ``radius`` bits do.

    Within a pair of tiles, links are replaced by stars over the same nodes, so the components
    are those of all pairs while the number of links stays below the number of fingerprints.
    A tile holds fingerprints of one population count; each pair of tiles whose counts differ by
    ``radius`` or less is one group.
    """
    counts = {r.ones: r.n for r in prints.groupBy(F.bit_count("fp").alias("ones")).agg(F.count("*").alias("n")).collect()}
    rows = min(max(sum(counts.values()) // 32, TILE_ROWS[0]), TILE_ROWS[1])
    tiles = F.array(*(F.lit(-(-counts.get(ones, 0) // rows)) for ones in range(65 + radius)))
    own = prints.select("fp", F.bit_count("fp").alias("ones")).withColumn("tile", F.pmod(F.xxhash64("fp"), tiles[F.col("ones")]).cast("int"))

    def meetings(first: Column, last: Column, group: Callable[[Column], tuple]) -> Column:
        """One struct for each tile number from first to last, none if last is smaller."""
        named = lambda t: F.struct(*(F.lit(x).alias(n) for n, x in zip(("low", "gap", "one", "two", "first"), group(t))))
        return F.transform(F.filter(F.sequence(first, F.greatest(first, last)), lambda t: t <= last), named)

    def met(gap: int) -> list[Column]:
        """The groups in which a tile meets those with ``gap`` more and with ``gap`` fewer bits set."""
        ones, tile = F.col("ones"), F.col("tile")
        above = meetings(tile if gap == 0 else F.lit(0), tiles[ones + gap] - 1, lambda t: (ones, gap, tile, t, True))
        fewer = tile if gap == 0 else F.when(ones >= gap, tiles[F.greatest(ones - gap, F.lit(0))]).otherwise(0)
        return [above, meetings(F.lit(0), fewer - 1, lambda t: (ones - gap, gap, t, tile, False))]

    pairs = own.select("fp", F.inline(F.concat(*(x for gap in range(radius + 1) for x in met(gap)))))
    return pairs.groupBy("low", "gap", "one", "two").applyInPandas(_linked(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included.  Null
    and empty texts have fingerprint zero and are linked like any other.  Repeated rows each
    give a row; ids may be null or repeated, and a component whose ids are all null has a null
    ``component_id``.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = stored(with_package(docs).select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    prints = stored(docs.groupBy("fp").agg(F.min("id").alias("lowest")), "distinct-fingerprints")
    root = components(links(prints, max_bits))
    member = prints.join(root, prints.fp == root.node, "left").select("fp", "lowest", F.coalesce("root", "fp").alias("root"))
    lowest = member.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = member.join(lowest, "root").select("fp", "component_id")
    return docs.join(classes, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate component.

    Rows that repeat an id are one document, of which one row stays; rows without an id all stay.
    """
    classes = stored(near_duplicates(docs, id_col, text_col, shingle_words, max_bits).where(F.col(id_col).isNotNull()), "near-duplicates")
    own = free_name(docs, "_id")
    ids = classes.groupBy(F.col(id_col).alias(own)).agg(F.count("*").alias("n"), F.max(F.col(id_col) == F.col("component_id")).alias("first"))
    kept = docs.join(ids.where("not first").select(own), F.col(id_col) == F.col(own), "left_anti")
    if ids.where("first and n > 1").isEmpty():
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))
