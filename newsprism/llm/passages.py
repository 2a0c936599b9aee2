"""Removal of passages that an earlier document already holds, by content-defined chunks.

A text is cut where a rolling gear hash of the bytes before a word is smallest among its
neighbours.  The cuts depend on nearby words only, so a repeated passage has the same chunks
wherever it stands and whatever was inserted before it.  Chunks are compared by digest across the
whole corpus, as many neighbours together as make a passage, so that what goes stands together in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import free_name, stored, with_package

#: A cut has the smallest hash among this many word starts on either side: chunks have as many words or more, about twice as many on average.
REACH = 3
#: Repeated passages with fewer words and fewer bytes than this stay, as licence lines, greetings and set phrases do.
#: The bytes count where white space does not part words, as in Chinese or Thai; 15 parted words rarely have as many.
MIN_WORDS, MIN_BYTES = 15, 240
#: In a run of this many bytes without white space, any character may start a chunk.
LONG_WORD = 64

#: One random 16-bit number for each byte value.  A shift by one bit for each byte makes the hash forget all but the last 16.
_GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, np.uint16)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear numbers of the last 16 bytes, each shifted by its distance."""
    hashes = _GEAR[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_starts(text: bytes) -> np.ndarray:
    """The byte offsets of the chunks; none for a text without words."""
    data = np.frombuffer(text, np.uint8)
    space = _IS_SPACE[data]
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(data) else np.empty(0, np.int64)
    if not len(words):
        return words
    places = words
    if np.diff(words, append=len(data)).max() > LONG_WORD:
        # Character starts far from the last white space; one in 8 keeps chunks about as long as elsewhere.
        since = np.arange(len(data)) - np.maximum.accumulate(np.where(space, np.arange(len(data)), 0))
        inside = (since > LONG_WORD) & ~space & (data & 0xC0 != 0x80)
        places = np.union1d(words, np.flatnonzero(inside & (_gear_hashes(data) >> 13 == 0)))
    before = _gear_hashes(data)[np.maximum(places - 1, 0)].astype(np.int64)
    padded = np.pad(before, REACH, constant_values=1 << 16)
    lowest = np.ones(len(places), bool)
    for i in range(REACH):
        lowest &= (before < padded[i : i + len(before)]) & (before <= padded[REACH + i + 1 : REACH + i + 1 + len(before)])
    lowest[0] = True
    return places[lowest]


def passages(text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shortest passage that begins with each chunk, and the shortest that ends the text, as numbers of the first chunk and the one behind.

    A passage has ``MIN_WORDS`` words or ``MIN_BYTES`` bytes besides white space; chunks too near the end begin none.
    """
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    new_word = ~space & np.concatenate([[True], space[:-1]])
    bounds = np.append(starts, len(text))
    ends = []
    for marks, least in ((new_word, MIN_WORDS), (~space, MIN_BYTES)):
        before = np.concatenate([[0], np.cumsum(marks)])[bounds]
        ends.append(np.searchsorted(before, before[:-1] + least))
    end = np.minimum(*ends)
    first = np.flatnonzero(end < len(bounds))
    return np.append(first, first[-1:]), np.append(end[first], [len(starts)] * len(first[-1:]))


def passage_digests(text: bytes) -> list[int]:
    """The digest of each passage, whatever white space ends its chunks."""
    starts = chunk_starts(text)
    if not len(starts):
        return []
    edges = [*starts.tolist(), len(text)]
    chunks = b"".join(xxhash.xxh3_64_digest(text[i:j].rstrip()) for i, j in zip(edges, edges[1:]))
    return [xxhash.xxh3_64_intdigest(chunks[8 * first : 8 * end]) - (1 << 63) for first, end in zip(*(part.tolist() for part in passages(text, starts)))]


def without_repeats(text: bytes, repeated: np.ndarray) -> tuple[bytes, int]:
    """The text without its ``repeated`` passages, given by their numbers, and the words removed.

    A part of a long unspaced stretch counts as one word removed.
    """
    starts = chunk_starts(text)
    firsts, ends = (part[repeated] for part in passages(text, starts))
    flags = np.zeros(len(starts) + 2, np.int64)
    np.add.at(flags, firsts + 1, 1)
    np.add.at(flags, ends + 1, -1)
    edges = np.flatnonzero(np.diff(np.append(np.cumsum(flags) > 0, False).astype(np.int8)))
    kept, at, removed = [], 0, 0
    bounds = np.append(starts, len(text))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at : bounds[first]])
        at, removed = int(bounds[last]), removed + len(text[bounds[first] : bounds[last]].split())
    return b"".join([*kept, text[at:]]), removed


def _digests(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([passage_digests(x) for x in batch], dtype=object)


def _cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, repeated in parts:
        rows = [(x, 0) if r is None or x is None else without_repeats(x, r) for x, r in zip(texts, repeated)]
        yield pd.DataFrame([(None if x is None else x.decode("utf-8", "replace"), n) for x, n in rows], columns=["text", "n_removed"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, repeated): the numbers of the passages that a document with a smaller id holds, for documents that have any."""
    digests = F.pandas_udf(_digests, "array<bigint>")(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    chunks = stored(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), digests.alias("digests")), "chunks")
    places = chunks.select("id", F.posexplode("digests").alias("place", "digest"))
    first = places.groupBy("digest").agg(F.min("id").alias("owner"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("of"), "owner")
    later = places.join(first, F.col("digest") == F.col("of")).where("owner < id").select("id", "place")
    return later.groupBy("id").agg(F.collect_set("place").alias("repeated"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that a document with a smaller id holds, and with ``n_removed`` words.

    A passage is a row of chunks with ``MIN_WORDS`` words or ``MIN_BYTES`` bytes that one earlier document holds; a few words at either
    end, which share a chunk with other text, can stay.  A document that only repeats others ends
    with an empty text.  Null texts stay null.  Rows that share an id count as one document and
    keep what they share; rows without an id are left as they are and are no source for others.
    A column named ``n_removed`` that was there before is overwritten, and an empty table stays empty.
    """
    own, places, new = (free_name(docs, name) for name in ("_id", "_repeated", "_new"))
    found = repeated_passages(with_package(docs), id_col, text_col).withColumnsRenamed({"id": own, "repeated": places})
    cut = F.pandas_udf(_cut, "text string, n_removed int")
    done = docs.join(found, F.col(id_col) == F.col(own), "left").withColumn(new, cut(F.col(text_col).cast("binary"), F.col(places)))
    return done.withColumns({text_col: F.col(new)["text"], "n_removed": F.col(new)["n_removed"]}).drop(new, own, places)
