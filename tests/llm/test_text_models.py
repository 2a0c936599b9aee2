"""Vector search, page text, piece encoding, toxicity and components."""

import os
import time

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from newsprism.llm import gru, transducer
from newsprism.llm.components import components
from newsprism.llm.html_text import main_text, page_texts
from newsprism.llm.queries import tokenizer_file
from newsprism.llm.toxicity import fit, score_toxicity
from newsprism.llm.transducer import Transducer, encode_and_decode
from newsprism.llm.vector_search import nearest_by_inner_product, top_k


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 24)).round(2)
    vectors[100:140] = vectors[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 1), (500, None, 1), (501, [float("nan")] * 24, 1), (502, [None] * 24, 1), (None, vectors[5].tolist(), 1), (550, [], 1)]
    found = nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int"))
    ids, whole = np.array([*range(400), 0]), np.floor(256 * np.vstack([vectors, vectors[:1]])).astype(int)
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(ids[i], n + 1, ids[j], scores[j]) for n, j in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_bounds_spare_most_exact_products(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where("embedding is not null").orderBy("vec_id").select("embedding").collect()
    vectors = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(np.int64)
    asked, counts = np.arange(0, len(vectors), 50), [0] * len(range(0, len(vectors), 50))
    scores = np.concatenate([x[2] for x in top_k(vectors[asked], asked, vectors, np.arange(len(vectors)), 5, counts)])
    every = vectors[asked] @ vectors.T
    every[np.arange(len(asked)), asked] = -(2**60)
    assert (scores.reshape(-1, 5) == -np.sort(-every, 1)[:, :5]).all()
    assert sum(counts) < every.size / 2


def test_search_of_an_empty_table(spark):
    assert nearest_by_inner_product(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}}


PAGE = """<html><head><title>T</title></head><body class="page has-sidebar"><nav><a href=/>Home</a></nav><div class="ad">Buy, buy, buy</div>
<div class=content><h2>Caf&eacute;</h2><p>One, <i>two</i>,
 three.<p>More &lt;text&gt;, with commas, here.<ul><li>a<li>b</ul><script>if (a < b) "</p>"</script></div>
<div id="comments"><p>First, great, thanks</p></div><footer>&copy; x</footer>"""


@pytest.mark.parametrize("html, text", [(PAGE, "Café\n\nOne, two, three.\n\nMore <text>, with commas, here.\n\na\n\nb"), (None, ""), ("", ""), ("<", "<"), ("plain", "plain"), ("<p", ""), ("<script>x", "")])
def test_main_text(html, text):
    assert main_text(html) == text


ARTICLE = "<h1>Birds</h1><p>Many quiet birds, old and young, sing near the river.</p><p>Then, at night, they sleep.</p>"
BESIDE = '<nav><a href=/>Home</a> menu</nav><div class="sidebar"><p>Side, text</p></div><div id="comments"><p>First, great, thanks, all</p></div><footer>&copy; x</footer>'


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout sidebar-right"><article>{ARTICLE}</article>{BESIDE}</div>',
        f'<div id="page" class="fixed-header">{ARTICLE}{BESIDE}</div>',
        f'<form action="/"><div class="search-page"><main>{ARTICLE}</main>{BESIDE}</div></form>',
        f'<div class="text">{ARTICLE}</div><div id="comments">{"<p>No, no, no, never, I say</p>" * 9}</div>',
        f'<div><div class="widget"><h1>Birds</h1><p>Many quiet birds, old and young, sing near the river.</p></div><div class="widget"><p>Then, at night, they sleep.</p></div><div class="widget menu">x</div></div>',
    ],
)
def test_wrappers_of_the_main_text_stay_whatever_their_name(page):
    assert main_text(f"<html><body>{page}</body></html>") == "Birds\n\nMany quiet birds, old and young, sing near the river.\n\nThen, at night, they sleep."


WHOLE = "Birds\n\nMany quiet birds, old and young, sing near the river.\n\nThen, at night, they sleep."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article>{ARTICLE}</article><article><h2>Fish</h2><p>They swim.</p></article>", f"{WHOLE}\n\nFish\n\nThey swim."),
        (f"<main><article>{ARTICLE}</article><article><p>They swim.</p></article></main>", f"{WHOLE}\n\nThey swim."),
        (f"<article>{ARTICLE}</article><article><a href=/>Fish</a> more</article><article class=related><p>Read on</p></article>", WHOLE),
        (f"<article><header><h1>Birds</h1><p>By Ann, 3 minutes</p></header>{ARTICLE[14:]}</article>", WHOLE),
        (f'<header><h1>The Site</h1></header><article><div class="entry-header"><h1>Birds</h1></div>{ARTICLE[14:]}</article>', WHOLE),
        (f'<article>{ARTICLE}<p class="social-history">Once, people kept them.</p></article>', f"{WHOLE}\n\nOnce, people kept them."),
        (f'<article>{ARTICLE}<section class="search-results"><p>We looked, long and hard, for nests.</p><p>None, alas.</p></section></article>', f"{WHOLE}\n\nWe looked, long and hard, for nests.\n\nNone, alas."),
        (f'<article>{ARTICLE}<div class="ad">Buy, buy, buy, buy, buy</div><div class="share-buttons"><a href=/>One, two, three, four</a></div></article>', WHOLE),
    ],
)
def test_all_of_the_articles_is_kept(page, text):
    assert main_text(f"<html><body>{page}{BESIDE}</body></html>") == text


@pytest.mark.parametrize("part", ["<h3>a", "<li>a", "<div>a", "<section><p>a", "<article><h3>a</section>"])
def test_unclosed_elements_take_linear_time(part):
    started = time.process_time()
    assert len(main_text(part * 30_000)) > 0
    assert time.process_time() - started < 6


def test_pages_without_main_text_have_none():
    assert main_text(f'<article></article><div class="ad"><p>Buy, buy, buy</p></div>{BESIDE}') == ""


def test_pages_keep_their_columns(spark):
    rows = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (None, None, None)], "page_id long, html string, text string")
    assert sorted(r.n_chars for r in page_texts(rows).collect()) == [0, 61, 61]
    assert page_texts(rows.limit(0)).collect() == []


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(model)
    texts = ["", " ", "  two  spaces ", "aaaaaaaaaaaaaaaaa", "Grüße, 世界 🎉\n\tend", "if (x==1) { return 1000000; }", open(os.__file__).read()]
    for text in texts:
        ids = transducer.encode(text)
        assert ids.tolist() == library.encode(text) and transducer.decode(ids) == text
    found = encode_and_decode(spark.createDataFrame([(1, "a b", 1), (None, None, 2)], "doc_id long, text string, id int"), model).collect()
    assert {(r.doc_id, tuple(r.ids), r.decoded) for r in found} == {(1, tuple(library.encode("a b")), "a b"), (None, (), "")}


def test_texts_with_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(transducer, "REMEMBERED", 5)
    model = tokenizer_file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(model)
    for text in ("one two three", "a b c d e f g h i j k l", "one two three four", "a b"):
        assert own.encode(text).tolist() == library.encode(text)


def test_unigram_path_is_the_cheapest():
    proto = sentencepiece_model_pb2.ModelProto()
    for text, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("▁a", -2, 1), ("a", -2.5, 1), ("b", -2.6, 1), ("ab", -4, 1), ("ba", -3.9, 1), ("bab", -7, 1)]:
        proto.pieces.add(piece=text, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = True
    model = proto.SerializeToString()
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(model)
    for text in ("ab", "abab", "ba bab", "bbaab", "abba"):
        assert transducer.encode(text).tolist() == library.encode(text)


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in gru.new_parameters(9, 1).items()}
    vectors, windows = rng.normal(size=(9, 16)), rng.integers(0, 9, (gru.WINDOW, 4))
    live, target = np.arange(gru.WINDOW)[:, None] < [32, 5, 32, 20], np.array([1.0, 0, 1, 0])

    def loss():
        logit = gru.forward(p, vectors @ p["input"] + p["bias"], windows, live)
        return np.mean(np.logaddexp(0, logit) - target * logit)

    grad, by_vector = gru.gradients(p, vectors, windows, live, target)
    for values, slope in [*((p[k], grad[k]) for k in grad), (vectors, by_vector)]:
        at = tuple(n // 2 for n in values.shape)
        values[at] += 1e-4
        up = loss()
        values[at] -= 2e-4
        assert np.isclose((up - loss()) / 2e-4, slope[at], rtol=1e-3, atol=1e-7)
        values[at] += 1e-4


def _labelled(n):
    """Made-up prose; a third of the texts hold words with the invented root "grub"."""
    rng = np.random.default_rng(n)
    texts, toxic = [], rng.random(n) < 0.33
    for bad in toxic:
        words = [f"{a}{b}" for a, b in zip(rng.choice(["mo", "ta", "li", "se"], 120), rng.choice(["ren", "do", "kil", "sa", "vu"], 120))]
        for at in rng.integers(0, 120, 3 * bad):
            words[at] = "grub" + rng.choice(["en", "ol", "ix", "am"])
        texts.append(" ".join(words))
    return texts, toxic


def test_toxicity_of_texts_not_seen():
    model = fit(*_labelled(300))
    texts, toxic = _labelled(200)
    assert np.mean((model.scores(texts) >= 0.5) == toxic) > 0.95
    # A short passage counts wherever it stands in a long text.
    assert model.scores([" ".join(texts) for texts in ([x for x, t in zip(texts, toxic) if not t], texts)]).round().tolist() == [0, 1]


def test_toxicity_does_not_depend_on_the_texts_before():
    texts, toxic = _labelled(300)
    model = fit(texts, toxic)
    short = [" ".join(text.split()[:n]) for n, text in zip(range(1, 60), texts)]
    alone = [model.scores([text])[0] for text in short]
    for first in ("grubol grubix", texts[0]):
        assert np.allclose(model.scores([first, *short])[1:], alone, rtol=1e-4, atol=1e-7)


def test_toxicity_of_odd_tables(spark):
    texts, toxic = _labelled(60)
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, ""), (None, "x"), (3, texts[3])], "doc_id long, text string").selectExpr("*", "1 toxic", "2 score")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(90, None), (None, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == 64 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert [r.score for r in found if r.doc_id in (90, 91)] == [0, 0]
    assert all(r.predicted == 0 for r in score_toxicity(docs, labels.limit(0)).collect())
    assert score_toxicity(docs.limit(0), labels).collect() == []
