"""Toxicity scores of whole documents by a recurrent network that reads all overlapping windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm import gru
from newsprism.llm.common import with_package

#: Labelled documents that a model is fitted on at most, of each class, and the characters that such a document may have.
FIT_TOXIC, FIT_OTHER, FIT_CHARS = 1000, 2000, 20_000
#: Documents in which a word must occur to enter the vocabulary.
MIN_DOCUMENTS = 3
#: Rounds of choosing windows, steps in each, windows in a step, and the first step size.
ROUNDS, STEPS, BATCH, RATE = 6, 60, 128, 0.01
#: Words scored together, and words whose gates a worker remembers.
SCORED, REMEMBERED = 100_000, 250_000
#: Everything in ASCII but lower-case letters and digits parts words.
_PARTED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(_PARTED).split()


class ToxicityModel:
    """Scores texts; the score is that of a text's most toxic window."""

    def __init__(self, vocabulary: dict[bytes, int], parameters: gru.Parameters):
        self.vocabulary, self.parameters = vocabulary, parameters
        self._forget()

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._gates = np.empty((2, 0, 3 * gru.STATE), np.float32)

    def __getstate__(self) -> tuple:
        return self.vocabulary, self.parameters

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the table of gates, which grows by the new ones."""
        if new := list(set(words).difference(self._places)):
            if len(self._places) + len(new) > REMEMBERED:
                self._places, new = {}, list(set(words))
            first = len(self._places)
            if first + len(new) > self._gates.shape[1]:
                wider = np.empty((2, max(REMEMBERED, len(new)), 3 * gru.STATE), np.float32)
                wider[:, :first] = self._gates[:, :first]
                self._gates = wider
            known = np.array([self.vocabulary.get(word, 0) for word in new])
            vectors = gru.word_vectors(self.parameters, known, *gru.byte_runs(new))
            self._places.update(zip(new, range(first, first + len(new))))
            self._gates[:, first : first + len(new)] = vectors @ self.parameters["input"] + self.parameters["bias"]
        return np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))

    def logits(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest window logit and that window's number; a text without words has -inf."""
        best, where = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64)
        full = [i for i, words in enumerate(texts) if words]
        if full:
            place, live, text, firsts = gru.window_places(np.array([len(texts[i]) for i in full]))
            ids = self._look_up([word for i in full for word in texts[i]])
            found = np.concatenate([gru.forward(self.parameters, self._gates, ids[place[:, at : at + 4096]], live[:, at : at + 4096]) for at in range(0, len(text), 4096)])
            best[full] = np.maximum.reduceat(found, firsts)
            order = np.lexsort((-found, text))
            where[full] = order[firsts] - firsts
        return best, where

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1, whatever a text's length; a text without words has 0."""
        out, group, held = [], [], 0
        for words in (words_of(text or "") for text in texts):
            group.append(words)
            held += len(words)
            if held > SCORED:
                out.append(self.logits(group)[0])
                group, held = [], 0
        logits = np.concatenate([*out, self.logits(group)[0]])
        return np.exp(-np.logaddexp(0, -logits))


def fit(texts: list[str], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Learn from texts that are labelled as a whole.

    Each round trains on one window of each text: the one that looks most toxic so far.  In a
    toxic text that is where the reason for its label stands; in another text it is the
    strictest counter-example.  A third of the windows are taken from other texts at random, so
    that the network knows more than such examples.  The first round judges windows by how much more often their
    words occur in toxic texts.
    """
    parted = [words_of(text) for text in texts]
    use = [i for i, words in enumerate(parted) if words]
    parted, toxic = [parted[i] for i in use], np.asarray(toxic, np.float32)[use]
    seen = Counter(word for words in parted for word in set(words))
    vocabulary = {word: i + 1 for i, word in enumerate(sorted(word for word, n in seen.items() if n >= MIN_DOCUMENTS))}
    model = ToxicityModel(vocabulary, gru.new_parameters(len(vocabulary) + 1, seed))
    if not len(toxic) or toxic.min() == toxic.max():
        model.parameters["out"][:] = 0
        model.parameters["base"][:] = 10 if len(toxic) and toxic[0] else -10
        return model
    p, rng = model.parameters, np.random.default_rng(seed)
    adam = gru.Adam(p, RATE)

    distinct = list(seen)
    number = {word: i for i, word in enumerate(distinct)}
    ids = [np.array([number[word] for word in words]) for words in parted]
    known = np.array([vocabulary.get(word, 0) for word in distinct])
    runs, begins = gru.byte_runs(distinct)
    sizes = np.diff(begins, append=len(runs))
    place, live, text, firsts = gru.window_places(np.array(list(map(len, ids))))
    line = np.concatenate(ids)
    others = np.flatnonzero(toxic[text] == 0)

    within = np.zeros((2, len(distinct)))
    for words, label in zip(ids, toxic.astype(int)):
        within[label, np.unique(words)] += 1
    shares = (within + 0.5) / (np.array([[np.sum(toxic == 0)], [np.sum(toxic == 1)]]) + 1)
    looks = np.where(live, np.log(shares[1] / shares[0])[line[place]], -np.inf).max(0)

    for turn in range(ROUNDS):
        if turn:
            gates = gru.word_vectors(p, known, runs, begins) @ p["input"] + p["bias"]
            looks = np.concatenate([gru.forward(p, gates, line[place[:, at : at + 4096]], live[:, at : at + 4096]) for at in range(0, len(text), 4096)])
        chosen = np.lexsort((-looks, text))[firsts]
        pools = chosen[toxic == 1], chosen[toxic == 0], others
        for step in range(STEPS):
            adam.rate = RATE * (1 - (turn * STEPS + step) / (ROUNDS * STEPS))
            batch = np.concatenate([rng.choice(pool, BATCH // 3) for pool in pools])
            words, inside = np.unique(line[place[:, batch]], return_inverse=True)
            own = runs[np.repeat(begins[words] - np.cumsum(sizes[words]) + sizes[words], sizes[words]) + np.arange(sizes[words].sum())]
            starts = np.cumsum(sizes[words]) - sizes[words]
            vectors = gru.word_vectors(p, known[words], own, starts)
            grad, by_vector = gru.gradients(p, vectors, inside.reshape(gru.WINDOW, -1), live[:, batch], toxic[text[batch]])
            grad["words"], grad["runs"] = np.zeros_like(p["words"]), np.zeros_like(p["runs"])
            np.add.at(grad["words"], known[words], by_vector[:, : gru.WORD_WIDTH])
            by_byte = np.repeat(by_vector[:, gru.WORD_WIDTH :] / np.sqrt(sizes[words])[:, None], sizes[words], 0)
            for column in own.T:
                np.add.at(grad["runs"], column, by_byte)
            adam.step(grad)
    return model


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels no model may see; documents without an id are among them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most ``FIT_TOXIC`` and ``FIT_OTHER`` labelled documents, chosen by the hash of their ids.

    The held-out fifth, documents of over ``FIT_CHARS`` characters and null labels are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    draw = lambda of, n: known.where(of).orderBy(F.xxhash64("_id"), "_id").limit(n)
    chosen = draw(F.col("toxic") == 1, FIT_TOXIC).unionByName(draw(F.col("toxic") != 1, FIT_OTHER))
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.char_length("text") <= FIT_CHARS)
    rows = slim.join(F.broadcast(chosen), F.col("id") == F.col("_id")).dropDuplicates(["id"]).select("id", "text", "toxic").toPandas().sort_values("id")
    return fit(rows["text"].tolist(), (rows["toxic"] == 1).to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column as DOUBLE."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()), dtype="float64")

    return F.pandas_udf(run, "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``held_out``, ``score`` from 0 to 1, and ``predicted`` (1 from 0.5 on).

    The model is fitted on a bounded sample of ``labels`` (doc_id, toxic) outside the held-out
    fifth and then reads the whole of every text.  Null and empty texts have score 0; without
    labels of both classes all texts have the same score but for those.  Repeated rows are
    scored alike and other columns are ignored.
    """
    model = fit_on_labels(with_package(docs), labels, id_col, text_col)
    rows = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), toxicity(F.col(text_col), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that ``score_toxicity`` would predict as toxic."""
    model = fit_on_labels(with_package(docs), labels, id_col, text_col)
    return docs.where(toxicity(F.col(text_col), model) < 0.5)
