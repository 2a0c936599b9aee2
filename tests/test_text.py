"""Text cleaning: combining, HTML stripping, accent folding, tokens, stop words, lemmas."""

import pyarrow as pa
from pyspark.sql import functions as F

from newsprism.functions import lexicon
from newsprism.functions import text as tx
from newsprism.session import BATCH_ROWS, BATCH_SETTING
from newsprism.sources.tables import Tables


def test_combine_strips_edges_and_propagates_null(spark):
    df = spark.createDataFrame([(1, "\t A ", "B\n"), (2, None, "x"), (3, "", ""), (4, "\x1c t ", " c ")],
                               "id INT, title STRING, content STRING")
    out = {r.id: r.c for r in df.select("id", tx.combine_columns("title", "content").alias("c")).collect()}
    assert out[1] == "Título: A; Conteúdo: B"
    assert out[2] is None
    assert out[3] == "Título: ; Conteúdo: "
    assert out[4] == "Título: t; Conteúdo: c"


def test_html_to_text_cases():
    assert tx.html_to_text("<p>a</p><figure><figcaption>x</figcaption></figure><p>b &amp; c</p>") == "ab & c"
    assert tx.html_to_text('a\n \n b<script>var t="</p>";</script><!-- c -->') == "a\n b"
    assert tx.html_to_text("<p>x&nbsp;y</p><style>p{}</style><div class=\"z") == "x y"
    assert tx.html_to_text("") == ""
    assert tx.html_to_text(None) is None


def test_strip_html_udf(spark):
    df = spark.createDataFrame([("<p>a</p><p>b</p>",), (None,)], "h STRING")
    assert [r[0] for r in df.select(tx.strip_html("h")).collect()] == ["ab", None]


def test_fold_accents_examples():
    assert tx.fold_accents_value("Ciências ação 1º ﬁm ß") == "Ciencias acao 1o fim ß"
    once = tx.fold_accents_value("Ação à ç")
    assert tx.fold_accents_value(once) == once


def test_clean_tokens_decodes_entities_after_folding(spark):
    df = spark.createDataFrame([("<p>Ação, a&ccedil;&atilde;o</p>",), ("",)], "t STRING")
    rows = [r[0] for r in df.select(tx.clean_tokens("t")).collect()]
    assert rows[0] == ["acao", ",", "ação"]
    assert rows[1] == []


def test_remove_stopwords_keeps_order_and_repeats(spark):
    docs = spark.createDataFrame([(1, ["de", "nao", "vaga", "vaga"]), (2, ["de"])], "id INT, tokens ARRAY<STRING>")
    stop = spark.createDataFrame([("de",), ("não",)], "word STRING")
    out = {r.id: r.tokens for r in lexicon.remove_stopwords(docs, "tokens", stop).collect()}
    assert out == {1: ["nao", "vaga", "vaga"], 2: []}


def test_remove_stopwords_join_path_matches(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ["de", "nao", "vaga", "de", "vaga"]), (2, [])], "id INT, tokens ARRAY<STRING>")
    stop = spark.createDataFrame([("de",), ("não",)], "word STRING")
    monkeypatch.setattr(lexicon, "MAX_INLINE_STOP_WORDS", 0)
    out = {r.id: r.tokens for r in lexicon.remove_stopwords(docs, "tokens", stop).collect()}
    assert out == {1: ["nao", "vaga", "vaga"], 2: []}


def test_lemmatize_lookup_and_join_paths(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ["vagas", "xyz", "vagas"]), (2, [])], "id INT, tokens ARRAY<STRING>")
    lex = spark.createDataFrame([("vagas", "vaga")], "form STRING, lemma STRING")
    out = {r.id: r.lemmas for r in lexicon.lemmatize(docs, "tokens", lex).collect()}
    assert out == {1: ["vaga", "xyz", "vaga"], 2: []}
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_FORMS", 0)
    out = {r.id: r.lemmas for r in lexicon.lemmatize(docs, "tokens", lex).collect()}
    assert out == {1: ["vaga", "xyz", "vaga"], 2: []}


def test_display_text(spark):
    df = spark.createDataFrame([("Título: a; Conteúdo: b" + "x" * 200,)], "c STRING")
    r = df.select(tx.readable_text("c").alias("r"), tx.preview_text("c").alias("p")).first()
    assert r.r.startswith("a:  b")
    assert len(r.p) == 120


def test_token_pattern_handles_nbsp_and_separators(spark):
    df = spark.createDataFrame([("a b\x1cc d_1 ;",)], "t STRING")
    assert df.select(tx.tokenize("t")).first()[0] == ["a", "b", "c", "d_1", ";"]


def test_captions_end_with_their_parent_and_ignore_stray_ends():
    assert tx.html_to_text("<p>a</p><figure><figcaption>x</figure><p>body</p>") == "abody"
    assert tx.html_to_text("<figcaption>x</script>y</figcaption>z") == "z"
    assert tx.html_to_text("<figcaption>x<br>y<p>z</figcaption>b<br>c") == "bc"


def test_repeated_and_null_lemmas_mean_the_same_on_both_paths(spark, monkeypatch):
    table = spark.createDataFrame([("foi", "ser"), ("foi", "ir"), ("foi", None), ("sol", None), (None, "x")], "form STRING, lemma STRING")
    docs = spark.createDataFrame([(1, ["foi", "sol", "foi"]), (2, [])], "id INT, tokens ARRAY<STRING>")
    for limit in (2_000_000, 0):
        monkeypatch.setattr(lexicon, "MAX_BROADCAST_FORMS", limit)
        assert {r.id: r.lemmas for r in lexicon.lemmatize(docs, "tokens", table).collect()} == {1: ["ir", "sol", "ir"], 2: []}


def test_long_batches_are_mapped_a_few_texts_at_a_time():
    import pyarrow as pa

    from newsprism.functions.text import TEXTS_AT_ONCE, map_texts

    texts = [None if i % 7 == 0 else f"t{i}" for i in range(2 * TEXTS_AT_ONCE + 3)]
    assert map_texts(str.upper, pa.array(texts), pa.string()).to_pylist() == [text and text.upper() for text in texts]
    assert map_texts(len, pa.array([], pa.string()), pa.int64()).to_pylist() == []


def test_workers_get_few_articles_at_a_time(spark, tmp_path):
    """A session without a setting of its own is given small batches; a chosen number stays."""
    def largest_batch(session):
        Tables(session, str(tmp_path))
        size = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "bigint")
        return session.range(3000, numPartitions=1).select(size(F.col("id").cast("string")).alias("n")).agg(F.max("n")).first()[0]

    plain, chosen = spark.newSession(), spark.newSession()
    plain.conf.unset(BATCH_SETTING)
    chosen.conf.set(BATCH_SETTING, 2000)
    assert largest_batch(plain) == BATCH_ROWS
    assert largest_batch(chosen) == 2000


def test_stop_words_are_looked_up_in_a_set(spark):
    """Each token costs one look-up, however long the list; null tokens go, and an empty list keeps all others."""
    df = spark.createDataFrame([(1, ["a", "w3", None, "b", "a"])], "id INT, tokens ARRAY<STRING>")
    stop = spark.createDataFrame([(f"w{i}",) for i in range(80)] + [(None,)], "word STRING")
    found = lexicon.remove_stopwords(df, "tokens", stop)
    assert "INSET" in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first().tokens == ["a", "b", "a"]
    assert lexicon.remove_stopwords(df, "tokens", stop.limit(0)).first().tokens == ["a", "w3", "b", "a"]
