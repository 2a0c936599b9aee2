"""SentencePiece encoding as a shortest path through weighted transducers.

A model file is compiled to three transducers.  The normaliser turns spaces into the word mark and
puts one before the text.  The pieces turn characters into piece ids, and characters that no piece
has into the ids of their bytes, at a cost.  The pair acceptor says which pieces may follow each
other: all of them, at the cost of their scores, in a unigram model, and in a byte-pair model only
those that its merges would leave apart, which makes the path unique.  Each input is composed with
them step by step, and its ids are those on the cheapest path in the tropical semiring (costs add
up along a path, and the least one counts).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from newsprism.llm.common import with_package

MARK = "▁"
#: Words that a worker remembers before it starts anew; a text with more is remembered until the next.
REMEMBERED = 800_000
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class Transducer:
    """The compiled transducers of one model.  Unigram and byte-pair models without a character map are supported."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("the model's normaliser does more than mark spaces")
        if trainer.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("the model is neither a unigram nor a byte-pair model")
        self._prefix = " " if norm.add_dummy_prefix else ""
        pieces = list(enumerate(proto.pieces))
        normal = [(i, x.piece, x.score) for i, x in pieces if x.type == _NORMAL]
        self._bytes = {int(x.piece[3:5], 16): i for i, x in pieces if x.type == _BYTE}
        self._unknown = next(i for i, x in pieces if x.type == _UNKNOWN)
        self._id = {text: i for i, text, _ in normal}
        self._cost = {text: -score for _, text, score in normal}
        self._fallback_cost = max(self._cost.values(), default=0.0) + 10.0
        self._edges: dict[int, tuple[list, list]] | None = None
        if trainer.model_type == _BPE:
            self._rank = self._cost
            self._edges = {self._id[text]: edges for _, text, _ in normal if (edges := self._merged(text))}
            self._cost = {text: 0.0 for _, text, _ in normal if self._id[text] in self._edges}
        #: Whether two pieces, as id * 2^32 + id, may follow each other; filled as they meet.
        self._pairs: dict[int, bool] = {}
        #: The pieces as a tree of characters; under the empty string stand a piece's id and cost.
        self._tree: dict = {}
        for text, cost in self._cost.items():
            node = self._tree
            for c in text:
                node = node.setdefault(c, {})
            node[""] = self._id[text], cost
        # Where no piece goes on to another word, words are paths of their own.
        self._by_word = not any(MARK in text.lstrip(MARK) for text in self._cost)
        self._known: dict[str, bytes] = {}
        self._spelt = [self._spelling(x) for _, x in pieces]

    @staticmethod
    def _spelling(piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        return b"" if piece.type == _CONTROL else " ⁇ ".encode() if piece.type == _UNKNOWN else piece.piece.replace(MARK, " ").encode()

    def _merged(self, text: str) -> tuple[list, list] | None:
        """What stands at the left and right end of ``text`` while its characters are merged.

        Lists of (symbol, rank of the merge that ends it), from the character to the whole;
        none if the merges don't lead to ``text``.
        """
        symbols = list(text)
        left, right = [[symbols[0], np.inf]], [[symbols[-1], np.inf]]
        while len(symbols) > 1:
            rank, at = min((self._rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == np.inf:
                return None
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            for ends, symbol in ((left, symbols[0]), (right, symbols[-1])):
                if symbol != ends[-1][0]:
                    ends[-1][1] = rank
                    ends.append([symbol, np.inf])
        return left, right

    def _apart(self, one: int, two: int) -> bool:
        """Whether the merges of ``one`` followed by ``two`` never join the two.

        Merges happen in the order of their ranks, and of equal ones the leftmost comes first.  A
        merge across the border happens if its rank comes up while both its parts are there.
        """
        ends, begins = self._edges[one][1], self._edges[two][0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], begins[j]
            rank = self._rank.get(a + b, np.inf)
            if rank < a_ends and rank <= b_ends and rank < np.inf:
                return False
            if a_ends == b_ends == np.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _path(self, text: str) -> bytes:
        """The ids on the cheapest path for normalised text."""
        size, pairs, tree, by_pair = len(text), self._pairs, self._tree, self._edges is not None
        # For each place: the least cost to get there, the piece that leads there (-1: a character by its bytes), and where that began.
        costs, pieces, starts = [0.0, *[np.inf] * size], [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            cost, last = costs[start], pieces[start]
            node, end = tree.get(text[start]), start + 1
            if (node is None or "" not in node) and cost + self._fallback_cost < costs[end]:
                costs[end], pieces[end], starts[end] = cost + self._fallback_cost, -1, start
            while node is not None:
                if "" in node:
                    piece, own = node[""]
                    if cost + own < costs[end]:
                        apart = True
                        if by_pair and last >= 0:
                            if (apart := pairs.get(last << 32 | piece)) is None:
                                apart = pairs[last << 32 | piece] = self._apart(last, piece)
                        if apart:
                            costs[end], pieces[end], starts[end] = cost + own, piece, start
                if end == size:
                    break
                node, end = node.get(text[end]), end + 1
        ids, at = [], size
        while at:
            start = starts[at]
            if pieces[at] >= 0:
                ids.append(pieces[at])
            else:
                ids += self._by_bytes(text[start:at])
            at = start
        return array("i", ids[::-1]).tobytes()

    def _by_bytes(self, text: str) -> list[int]:
        """The ids of the text's bytes, last one first."""
        return [self._bytes[x] for x in reversed(text.encode())] if self._bytes else [self._unknown]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit numbers."""
        if not text:
            return np.empty(0, np.int32)
        text = self._prefix + text
        if not self._by_word:
            return np.frombuffer(self._path(text.replace(" ", MARK)), np.int32)
        words = re.findall("[^ ]+| +[^ ]*", text) if "  " in text or text[0] != " " else [f" {word}" for word in text[1:].split(" ")]
        known = self._known
        new = set(words).difference(known)
        if known and len(known) + len(new) > REMEMBERED:
            known.clear()
            self._pairs.clear()
            new = set(words)
        for word in new:
            known[word] = self._path(word.replace(" ", MARK))
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self._spelt.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self._prefix)


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """One for each worker process, which keeps the words it has met."""
    return Transducer(model)


def _run(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            ids = [transducer.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(map(transducer.decode, ids), pa.string())], ["id", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, the ``ids`` of its whole text, and ``decoded``, the text that they stand for.

    Null and empty texts have no ids and decode to an empty text.  ``decoded`` equals the text
    but for word marks (U+2581) in it, which come back as spaces.  Repeated rows are encoded
    alike, ids may be null, and other columns are ignored.
    """
    slim = with_package(docs).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(_run(model), "id bigint, ids array<int>, decoded string").withColumnRenamed("id", id_col)
