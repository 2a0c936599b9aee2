"""Cross-validation, calibration, model comparison and self-training on made-up articles."""

import datetime as dt
import hashlib

import numpy as np
import pytest

from newsprism.operators import calibrate
from newsprism.plans import queries, runs

DAY = dt.datetime(2024, 1, 5)
TELLING = {"Ciências": "pesquisa", "Eventos": "palestra", "Informes": "aviso", "Vagas": "edital"}


def pooled(points):
    """Pool-adjacent-violators over (probability, right) in plain Python: {probability: value}."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        hits = [y for at, y in points if at == x]
        blocks.append([sum(hits), len(hits), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: total / n for total, n, xs in blocks for x in xs}


def test_calibration_equals_pooling_adjacent_violators(spark):
    rng = np.random.default_rng(8)
    points = [(float(p), int(rng.random() < p * p)) for p in rng.integers(25, 100, 300) / 100]
    gold = spark.createDataFrame([(p, "a", "a" if right else "b") for p, right in points], "probability DOUBLE, target STRING, predicted STRING")
    want = pooled(points)
    model = calibrate.fit_calibration(gold.repartition(5))
    got = calibrate.calibrated(model, gold).collect()
    assert all(r.calibrated == pytest.approx(want[r.probability], abs=1e-9) for r in got)
    assert np.mean([r.calibrated for r in got]) == pytest.approx(np.mean([right for _, right in points]))
    new = [0.0, 0.333, 0.5049, 1.0]
    line = np.interp(new, sorted(want), [want[x] for x in sorted(want)])
    table = spark.createDataFrame([(x,) for x in new], "probability DOUBLE")
    assert [r.calibrated for r in calibrate.calibrated(model, table).collect()] == pytest.approx(line.tolist())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled rows that hold the word "gabarito", and unlabelled articles that do not."""
    root = str(tmp_path_factory.mktemp("tables"))
    names = list(TELLING)
    word = lambda i: TELLING[names[i % 4]]
    gold = [(i, f"titulo {i}", f"<p>{word(i)} gabarito texto{i} {word(i)}</p>", names[i % 4], DAY) for i in range(120)]
    posts = [(i, i, DAY, DAY, DAY, (f"noticia {i}",), (f"<p>{word(i)} campus numero{i} {word(i)}</p>",)) for i in range(200)]
    posts.append((500, 500, DAY, DAY, DAY, ("rotulado",), (gold[0][2],)))
    spark.createDataFrame(gold, "gold_id BIGINT, title STRING, content STRING, target STRING, labelled_at TIMESTAMP").write.parquet(f"{root}/gold_labels.parquet")
    schema = "fetch_id BIGINT, id BIGINT, date TIMESTAMP, modified TIMESTAMP, fetched_at TIMESTAMP, title STRUCT<rendered: STRING>, acf STRUCT<corpo: STRING>"
    spark.createDataFrame(posts, schema).write.parquet(f"{root}/feed_posts.parquet")
    spark.createDataFrame([("de",)], "word STRING").write.parquet(f"{root}/stop_words.parquet")
    spark.createDataFrame([("editais", "edital")], "form STRING, lemma STRING").write.parquet(f"{root}/lemma_lexicon.parquet")
    return root


def test_labelled_rows_never_enter_the_final_fit(spark, folder):
    run = runs.self_training(spark, folder)
    vocabulary, model = runs.load_classifier(spark, run.final)
    words = set(vocabulary.stages[0].vocabulary)
    assert {"campus", "edital"} <= words and "gabarito" not in words
    stored = {r.id: r.target for r in spark.read.parquet(run.pseudo_labels_path).collect()}
    assert len(stored) > 100 and 500 not in stored
    assert all(target == list(TELLING)[i % 4] for i, target in stored.items())
    assert "gabarito" in runs.load_classifier(spark, run.seed)[0].stages[0].vocabulary


def test_every_article_gets_a_category(spark, folder):
    got = {r.id: r for r in queries.label_corpus_job(spark, folder).collect()}
    assert len(got) == 201 and {i for i, r in got.items() if r.hand_label} == {500}
    assert all(r.target == r.predicted == list(TELLING)[i % 4] for i, r in got.items() if i != 500)
    assert got[500].target == got[500].hand_label == "Ciências"


def test_pseudo_labels_start_at_the_threshold(spark, monkeypatch):
    pool = spark.createDataFrame([(1, "c", "Vagas", 0.8, "t"), (2, "c", "Vagas", 0.79, "t"), (3, "c", "Eventos", 0.97, "t")],
                                 "id BIGINT, combined STRING, predicted STRING, probability DOUBLE, text STRING")
    monkeypatch.setattr(runs, "scored_pool", lambda *_: pool)
    assert {(r.id, r.target) for r in runs.pseudo_labels(spark, None, None).collect()} == {(1, "Vagas"), (3, "Eventos")}
