"""The whole pipeline over made-up documents."""

import random

import numpy as np
import pytest

import corpus_pipeline
from newsprism.llm.queries import tokenizer_ranks
from newsprism.llm.tokenizer import ByteTokenizer

WORDS = [a + b for a in "ba ce di fo gu la me ni po ru".split() for b in "sta ren lim dor kan vel mir tos".split()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents, insults, copies, a shared passage, repeated rows, nulls, and columns with the names that operators use."""
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    # The insult is a made-up word.
    toxic = lambda: f"{prose(30)} zzkrag you zzkrag {prose(20)}"
    passage = prose(80)
    texts = {i: toxic() if i % 4 == 0 else prose(60) for i in range(300)}
    texts |= {1001: texts[1], 1002: f"{prose(30)} {passage} {prose(30)}", 1003: f"{prose(40)} {passage} {prose(20)}", 1004: "", 1005: None, 1006: "write to ann@mail.example.com " + prose(40)}
    rows = [(i, t, "en", "s", len(t or ""), 7, 8) for i, t in texts.items()]
    rows += [rows[2], (None, prose(50), None, None, None, 7, 8)]
    root = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, _id INT, _new INT").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "personal_data", "packing"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(corpus_pipeline.stored(stage(spark, kept[-1], folder), name))
    assert all(part.columns == docs.columns for part in kept[:-1])
    ids = [[r.doc_id for r in part.select("doc_id").collect()] for part in kept]
    clean = {i for i in range(300) if i % 4}
    assert clean | {None, 1001, 1002, 1003, 1004, 1005, 1006} <= set(ids[1]) and not set(ids[1]) & {i for i in range(300) if i % 4 == 0}
    assert clean | {None, 1002, 1003, 1006} <= set(ids[2]) and 1001 not in ids[2] and len(ids[2]) == len(set(ids[2]))
    texts = {r.doc_id: r for r in kept[4].collect()}
    assert len(texts[1003].text.split()) < 90 and texts[1003].n_chars == len(texts[1003].text)
    assert "ann@mail" not in texts[1006].text and "@" in texts[1006].text
    tokenizer, own = ByteTokenizer(tokenizer_ranks()), {i: [] for i in texts}
    for piece in sorted(kept[5].collect(), key=lambda r: r.start):
        own[piece.doc_id] += piece.ids
        assert piece.length == len(piece.ids)
    assert all(np.array(found, "<u4").tobytes() == tokenizer.encode(texts[i].text or "") + bytes(4) for i, found in own.items())
    assert set(ids[5]) == set(texts) and {(r._id, r._new) for r in texts.values()} == {(7, 8)}


def test_documents_that_only_repeat_others_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (1, 1001, 1004, 1005)")
    assert {r.doc_id for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()} == {1, 1004, 1005}


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
