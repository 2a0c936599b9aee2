"""Quality scores by compression: a text is good if good texts help more than bad ones to compress it.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.  How many
bytes the good one saves in comparison with the bad one, for each byte of the text, becomes a
probability by a logistic curve that is fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import with_package
from newsprism.llm.toxicity import held_out

#: Labelled texts of each class that a dictionary is built from at most, and texts that the curve is fitted on at most.
DICTIONARY_TEXTS, CURVE_TEXTS = 2000, 4000
#: Pieces taken from each text, evenly over its length, for a dictionary, and their characters.
PIECES, PIECE = 8, 512
#: Bytes of a dictionary, and bytes of a text that are compressed at once: the dictionary helps little beyond them.
DICTIONARY, BLOCK = 110_000, 1024
#: Compression level.
LEVEL = 3
#: Weight of the average text, in bytes, in a text's difference: a few words say little.
PRIOR = 60


@dataclass
class CompressionModel:
    """The dictionaries of good and bad texts, the average difference, and the curve's offset and slope."""

    good: bytes
    bad: bytes
    average: float = 0.0
    offset: float = 0.0
    slope: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        books = [zstandard.ZstdCompressionDict(book) for book in (self.good, self.bad)]
        for book in books:
            book.precompute_compress(level=LEVEL)
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=book, **plain) for book in books]

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_compressors"}

    def difference(self, text: str | None) -> tuple[int, int]:
        """Bytes that the whole text takes less with the good dictionary than with the bad one, and its own bytes."""
        data = (text or "").encode()
        blocks = [data[start : start + BLOCK] for start in range(0, len(data), BLOCK)]
        good, bad = (sum(len(press.compress(block)) for block in blocks) for press in self._compressors)
        return bad - good, len(data)

    def normalised(self, saved: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (saved + PRIOR * self.average) / (size + PRIOR)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        saved, size = np.array([self.difference(text) for text in texts], float).reshape(-1, 2).T
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * self.normalised(saved, size), -30, 30)))


def build_dictionary(pieces: list[str]) -> bytes:
    """A trained dictionary; too few pieces to train on are themselves the dictionary."""
    samples = [piece.encode() for piece in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


def logistic_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Offset and slope of the most likely logistic curve.  The targets keep off 0 and 1, so that classes which x parts cleanly give a finite slope."""
    if not len(x):
        return 0.0, 0.0
    ones = y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    scale = x.std() or 1.0
    rows, weights = np.column_stack([np.ones(len(x)), (x - x.mean()) / scale]), np.zeros(2)
    loss = lambda w: np.logaddexp(0, rows @ w).sum() - target @ (rows @ w)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-rows @ weights))
        bend = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        move = np.linalg.solve(bend, rows.T @ (chance - target))
        while loss(weights - move) > loss(weights) and np.abs(move).max() > 1e-9:
            move /= 2
        weights = weights - move
    slope = weights[1] / scale
    return float(weights[0] - slope * x.mean()), float(slope)


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> CompressionModel:
    """Fit on a bounded sample of ``labels`` (doc_id, quality) outside the held-out fifth, chosen by the hash of their ids.

    Half of the labelled texts are for the dictionaries and half for the curve.  Only pieces of the former and the
    differences of the latter reach the driver, so that texts may have any length.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_good"))
    known = known.withColumn("_turn", F.xxhash64("_id"))
    draw = lambda rows, n: rows.orderBy("_turn", "_id").limit(n)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.length("_text") > 0)
    first = F.col("_turn") % 2 == 0

    chosen = draw(known.where(first & (F.col("_good") == 1)), DICTIONARY_TEXTS).unionByName(draw(known.where(first & (F.col("_good") != 1)), DICTIONARY_TEXTS))
    stride = F.greatest(F.lit(PIECE), F.floor(F.char_length("_text") / PIECES)).cast("int")
    pieces = F.filter(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(F.col("_text"), i * stride + 1, F.lit(PIECE))), lambda piece: piece != "")
    rows = texts.join(F.broadcast(chosen), "_id").select("_id", "_good", pieces.alias("pieces")).collect()
    rows.sort(key=lambda row: (row["_id"], row["pieces"]))
    model = CompressionModel(*(build_dictionary([piece for row in rows if (row["_good"] == 1) == good for piece in row["pieces"]]) for good in (True, False)))

    def compress(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.difference(text) for text in column], columns=["saved", "size"])

    curve = texts.join(F.broadcast(draw(known.where(~first), CURVE_TEXTS)), "_id")
    found = curve.select("_good", F.pandas_udf(compress, "saved BIGINT, size BIGINT")("_text").alias("at")).select("_good", "at.*").toPandas()
    if len(found):
        saved, size = found["saved"].to_numpy(float), found["size"].to_numpy(float)
        model.average = float((saved / size).mean())
        model.offset, model.slope = logistic_curve(model.normalised(saved, size), (found["_good"] == 1).to_numpy(float))
    return model


def quality(text: Column, model: CompressionModel) -> Column:
    """The score of a text column as DOUBLE."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()), dtype="float64")

    return F.pandas_udf(run, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``held_out``, ``score`` (the probability that it is good) and ``predicted`` (1 from ``threshold`` on).

    The model is fitted on a bounded sample of ``labels`` (doc_id, quality) outside the held-out fifth and reads the whole
    of every text.  Null and empty texts have the score of an average text.  Without labels all scores are 0.5.  Repeated rows
    are scored alike, other columns are ignored, and an empty table gives an empty result.
    """
    model = fit_on_labels(with_package(docs), labels, id_col, text_col)
    rows = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), quality(F.col(text_col), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
