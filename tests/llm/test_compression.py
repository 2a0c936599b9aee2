"""The compression classifier on made-up prose and junk."""

import random

import numpy as np
import pytest

from newsprism.llm.compression import CompressionModel, build_dictionary, logistic_curve, score_quality

WORDS = "the river and many quiet birds sing near old houses while people walk home before night falls over hills".split()


def prose(rng: random.Random, n: int = 120) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def junk(rng: random.Random, n: int = 120) -> str:
    return " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(n))


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng) if i % 3 else junk(rng)) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, prose(rng, 300_000)), (1003, "x"), (None, texts[1][1]), texts[1]]
    docs = spark.createDataFrame(texts + odd, "doc_id BIGINT, text STRING").selectExpr("*", "'de' AS _text", "0 AS quality", "1 AS _id")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1002, 1), (5, 1), (7, None), (2000, 0)], "doc_id BIGINT, quality INT")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(texts) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(held) > 50 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1000].score == by_id[1001].score and by_id[1002].predicted == 1
    assert by_id[None].held_out and by_id[None].score == by_id[1].score


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5, 0.5]
    assert score_quality(docs.where("false"), labels).count() == 0


def test_every_part_of_a_text_counts():
    rng = random.Random(1)
    model = CompressionModel(build_dictionary([prose(rng) for _ in range(300)]), build_dictionary([junk(rng) for _ in range(300)]))
    good, bad = prose(rng, 400), junk(rng, 400)
    saved = [model.difference(text)[0] for text in (good, good + bad, bad)]
    assert saved[0] > 0 > saved[2] and saved[0] > saved[1] > saved[2]


@pytest.mark.parametrize("parted", [False, True])
def test_logistic_curve(parted):
    rng = np.random.default_rng(0)
    x = rng.normal(size=20_000)
    y = (x > 0.5 if parted else rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * x))).astype(float)
    offset, slope = logistic_curve(x, y)
    assert np.isfinite([offset, slope]).all() and -offset / slope == pytest.approx(0.5 if parted else 1 / 3, abs=0.05)
    assert parted or slope == pytest.approx(3, abs=0.15)
