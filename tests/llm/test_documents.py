"""Document operators against plain Python versions, on small rows that include odd ones."""

import os
import re
import time
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from newsprism.llm.common import with_package
from newsprism.llm.packing import pack, packing_plan
from newsprism.llm.passages import MIN_WORDS, passage_digests, remove_repeated_passages, without_repeats
from newsprism.llm.pseudonyms import Pseudonyms, pseudonymise
from newsprism.llm.quality import PRIOR, adaptive_limits, quality_verdicts
from newsprism.llm.queries import tokenizer_ranks
from newsprism.llm.sharding import balanced_shards
from newsprism.llm.simhash import near_duplicates, without_near_duplicates
from newsprism.session import BATCH_ROWS, BATCH_SETTING

WORDS = "the old river house stands near a green field and many quiet birds sing there when cold rain falls on its stone roof tonight".split()
#: Columns whose names the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, fp long, row long, part int, n_words int, limits string, content string"


def _rows():
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[1] + " indeed", "", None, " \t\n", "Ünï\x0bcode | ## A B", "same line here\nsame line here\n\nother", "long " * 20_000, "x" * 50_000, texts[0]]
    ids = [*range(len(texts) - 2), 3, None]
    rows = [(i, t, ("en", None)[n % 3 == 0], f"s{n % 2}", None, 1, 2, 3, 4, 5, "l", "c") for n, (i, t) in enumerate(zip(ids, texts))]
    return [*rows, rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _words(text)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, none):
    rows = [(r[0], _fingerprint(r[1])) for r in _rows()]
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in combinations(range(len(rows)), 2):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 2:
                root[i] = root[j] = min(root[i], root[j])
    lowest = {k: min((rows[i][0] for i in range(len(rows)) if root[i] == k and rows[i][0] is not None), default=None) for k in root}
    want = Counter((i, f"{fp:016x}", lowest[k]) for (i, fp), k in zip(rows, root))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == want
    assert near_duplicates(none).collect() == []


def test_one_document_of_each_group_stays(docs):
    kept = without_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert {0, 1}.issubset(ids) and 60 not in ids and ids.count(5) == 1 and ids.count(None) == 1


def test_statistics_equal_counts_in_python(docs, none):
    def counts(text):
        words = _words(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    found = quality_verdicts(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter((r[0], *counts(r[1])) for r in _rows())
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in found)
    assert quality_verdicts(none).collect() == []


def test_limits_follow_the_group(spark):
    rng = np.random.default_rng(1)
    text = lambda mark: " ".join(f"w{n}{mark if n % 5 == 0 else ''}" for n in rng.integers(0, 10_000, 80))
    # In source b every document has symbols, in source a only one.
    rows = [(i, text("####" if i >= 200 or i == 7 else ""), "en", "ab"[i >= 200]) for i in range(400)]
    found = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, kept in found.items() if not kept] == [7]


def test_limits_change_smoothly_with_the_size_of_a_group(spark):
    """The limits equal those computed from exact quartiles, within the sketches' error, for groups of 1 to 300 documents."""
    rng = np.random.default_rng(3)
    rows = [(lang, f"s{n}", int(x)) for lang, low in (("en", 0), (None, 40)) for n in (1, 7, 99, 101, 300) for x in rng.integers(low, low + n, n)]
    stats = spark.createDataFrame(rows, "lang string, source string, n_symbols int").selectExpr("*", "100 word_chars", "0 n_capitals", "0 n_dup_lines", "1 n_lines", "0 n_repeat_words", "20 n_words")

    def fence(values):
        low, high = np.quantile(np.array(values) / 100, [0.25, 0.75], method="inverted_cdf")
        return high + 3 * max(high - low, 0.02)

    found = {(r.lang, r.source): r.limits.symbol_share for r in adaptive_limits(stats, ["lang", "source"]).collect()}
    for lang, source in {r[:2] for r in rows}:
        want = fence([x for *_, x in rows])
        for mine in ([x for a, _, x in rows if a == lang], [x for a, b, x in rows if (a, b) == (lang, source)]):
            want = (len(mine) * fence(mine) + PRIOR * want) / (len(mine) + PRIOR)
        assert found.pop((lang, source)) == pytest.approx(want, rel=0.04)
    assert not found


def test_equal_texts_stay_together_within_the_tolerance(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "repeat(chr(97 + cast(id % 10 as int)), 92) text")

    def shards(tolerance):
        groups, sizes = defaultdict(set), Counter()
        for r in balanced_shards(docs, 4, tolerance=tolerance).collect():
            groups[r.text_crc32].add(r.shard)
            sizes[r.shard] += r.size
        return max(map(len, groups.values())), max(sizes.values()) - min(sizes.values())

    assert shards(0) == (2, 0)
    assert shards(0.25) == (1, 10_000)


def test_shards_are_contiguous_and_near_equal(docs, none, spark):
    found = balanced_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 8, crc32((r[1] or "").encode())) for r in _rows())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(4))
    assert balanced_shards(none).collect() == []
    many = spark.range(5000).selectExpr("id doc_id", "repeat('a', cast(id % 90 as int)) text")
    sizes = Counter()
    for r in balanced_shards(many, 8).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())


def test_packed_pieces_hold_each_token_once(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = [(r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")) for r in _rows()]
    found = pack(docs, tokenizer_ranks()).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in found) == Counter(
        (i, at, len(x[at : at + 1024]), crc32(x[at : at + 1024].tobytes()), len(x)) for i, x in ids for at in range(0, len(x), 1024)
    )
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack(none, tokenizer_ranks()).collect() == []


def test_token_ids_are_not_sent_between_tasks(docs):
    """Places come to the pieces; the pieces, which hold the bulk of the bytes, are neither sorted nor shuffled."""
    packed = pack(docs, tokenizer_ranks(), with_ids=True)
    plan = docs.sparkSession._jvm.PythonSQLUtils.explainString(packed._jdf.queryExecution(), "formatted")
    sent = [node for node in plan.split("\n\n") if re.match(r"\(\d+\) (Exchange|Sort|BroadcastExchange)\b", node.strip())]
    assert sent and not [node for node in sent if re.search(r"\bids#", node)]
    assert all(len(r.ids) == r.length and crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in packed.collect())


def test_workers_get_few_documents_at_a_time(spark):
    plain = spark.newSession()
    plain.conf.unset(BATCH_SETTING)
    with_package(plain.range(1))
    assert plain.conf.get(BATCH_SETTING) == str(BATCH_ROWS)


def test_plan_fills_windows_and_uses_the_histogram_up():
    histogram = np.random.default_rng(2).poisson(40, 257)
    histogram[[0, 256]] = 0
    plan = packing_plan(histogram)
    used = plan.groupby("length")["times"].sum().reindex(range(257), fill_value=0)
    assert (used.to_numpy() == histogram).all()
    sequences = (plan["sequence"] + plan["times"]).max()
    assert (histogram * np.arange(257)).sum() / (256 * sequences) > 0.98
    assert packing_plan(np.zeros(257, int)).empty


def test_repeated_passages_go_and_other_text_stays(spark, docs, none):
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    passage, licence = text(60), "Free to use under the terms of the licence."
    rows = [(i, f"{text(40 + i)} {passage if i % 2 else ''} {text(30)}\n{licence} {text(9)}") for i in range(40)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        if i % 2 and i > 1:
            assert 30 <= found[i].n_removed <= 60 and len(found[i].text) < len(text) - 200 and licence in found[i].text
        else:
            assert found[i].text == text and found[i].n_removed == 0
    odd = remove_repeated_passages(docs)
    assert odd.count() == docs.count() and [r.text for r in odd.where("doc_id = 63").collect()] == [None]
    assert remove_repeated_passages(none).collect() == []


def test_repeated_passages_without_spaces_go():
    rng = np.random.default_rng(6)
    # Random Chinese characters, made up for the test.
    text = lambda n: "".join(map(chr, rng.integers(0x4E00, 0x9FA5, n)))
    passage, lines = text(600), "\n".join(text(20) for _ in range(12))
    documents = [text(150) + passage + text(90), text(200) + passage + text(80), lines, lines]
    digests = [passage_digests(x.encode()) for x in documents]
    cut = lambda i, earlier: without_repeats(documents[i].encode(), np.flatnonzero(np.isin(digests[i], digests[earlier])))
    left, removed = cut(1, 0)
    assert 280 <= len(left.decode()) < 500 and left.decode()[:200] == documents[1][:200] and removed == 1
    assert cut(3, 2) == (b"", 12)


def test_removed_passages_stand_together_in_an_earlier_document(spark):
    """Compared with a plain search: short phrases from many documents, in a row, are no repeated passage."""
    rng = np.random.default_rng(11)
    phrases = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 7)) for _ in range(60)]
    texts = [" ".join(phrases[i] for i in rng.permutation(60)[:12]) for _ in range(120)]
    texts += [" ".join([phrases[0], *texts[i].split()[10:50], phrases[1]]) for i in range(40)]
    runs = lambda words: {tuple(words[i : i + MIN_WORDS]) for i in range(len(words) - MIN_WORDS + 1)}
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    earlier, copied = {}, 0
    for i, text in enumerate(texts):
        for run in runs(text.split()):
            earlier.setdefault(run, i)
    for r in found:
        words, kept = texts[r.doc_id].split(), iter(r.text.split())
        ahead, gone = next(kept, None), []
        for place, word in enumerate(words):
            if word == ahead:
                ahead = next(kept, None)
            else:
                gone.append(place)
        assert ahead is None and len(gone) == r.n_removed
        covered = {j for j in range(len(words) - MIN_WORDS + 1) if earlier[tuple(words[j : j + MIN_WORDS])] < r.doc_id for j in range(j, j + MIN_WORDS)}
        assert set(gone) <= covered
        copied += r.doc_id >= 120 and r.n_removed >= 20
    assert copied == 40


def test_columns_with_clashing_names_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text, 8, 9, 10), (None, None, 1, 1, 1)], "doc_id long, text string, _id int, _NEW int, _repeated int")
    for changed in (remove_repeated_passages(docs), pseudonymise(docs, b"k"), without_near_duplicates(docs)):
        assert changed.columns[:5] == docs.columns
        assert {(r._id, r._NEW, r._repeated) for r in changed.collect()} >= {(5, 6, 7), (1, 1, 1)}


def test_spellings_of_a_phone_number_stay_linked():
    names, digits = Pseudonyms(b"a key for this test"), lambda x: re.sub(r"\(0\)|[^0-9]", "", x)
    # Numbers made up for the test, from ranges reserved for that.
    for code, spellings in {
        "44": ["+44 20 7946 0958", "+442079460958", "+44-20-7946-0958", "+44 (0)20 7946 0958"],
        "49": ["+49 30 23125 123", "+493023125123", "+49 (30) 23125 123"],
        "1": ["+1 (316) 555-2121", "+13165552121", "+1.316.555.2121"],
        "351": ["+351 21 234 5678", "+351212345678"],
    }.items():
        new = [names.replace(f"call {x} now")[0] for x in spellings]
        assert len({digits(x) for x in new}) == 1 and digits(new[0]).startswith(code) and digits(new[0]) != digits(spellings[0])
        assert all(re.sub("[0-9]", "0", a) == re.sub("[0-9]", "0", f"call {b} now") for a, b in zip(new, spellings))


def test_long_unspaced_texts_take_linear_time():
    started = time.process_time()
    text = "a" * 1_000_000
    assert Pseudonyms(b"k").replace(f"{text} x@y") == (f"{text} x@y", 0)
    assert time.process_time() - started < 5


def test_ibans_end_where_their_check_does():
    names = Pseudonyms(b"a key for this test")
    # All numbers here are made up for the test or published examples.
    for iban, after in [("ES91 2100 0418 4502 0005 1332", " EUR 50"), ("ES9121000418450200051332", " BIC CAIX"), ("AT61 1904 3002 3457 3201", " EUR"), ("AT61 1904 3002 3457 3201", " 2024 A")]:
        new, count = names.replace(f"to {iban}{after}")
        assert count == 1 and new == f"to {names.iban(iban)}{after}" and iban not in new
    two = "AT61 1904 3002 3457 3201 ES91 2100 0418 4502 0005 1332"
    assert names.replace(two) == (f"{names.iban(two[:24])} {names.iban(two[25:])}", 2)
    assert names.replace(f"NR42 {two[:24]}") == (f"NR42 {names.iban(two[:24])}", 1)
    assert names.replace("AT61 1904 3002 3457 3202 EUR") == ("AT61 1904 3002 3457 3202 EUR", 0)


def test_pseudonyms_keep_format_and_links(docs, none):
    names = Pseudonyms(b"a key for this test")
    # All numbers and addresses here are made up for the test.
    text = "card 4111 1111 1111 1111, born 1984-02-29, +1 (316) 555-2121, 27.178.215.227, ann.b@mail2.example.com, DE89 3704 0044 0532 0130 00, token = \"0641917ea4e9feb9\""
    new, count = names.replace(text)
    assert count == 7 and len(new.split(",")) == 7 and names.replace(text)[0] == new
    shape = lambda x: re.sub("[0-9]+", "0", re.sub("[a-z]", "a", x))
    assert all(a != b and shape(a) == shape(b) for a, b in zip(text.split(",")[:5], new.split(",")[:5]))
    assert names.card(re.search("card ([0-9 ]+)", new)[1]) and names.iban(re.search("DE[0-9 ]+[0-9]", new)[0])
    for plain in ("4111 1111 1111 1112", "version 1.2.3.4.5", "300.1.1.1", "pi is 3.14159265358979", "in 2021 and 2022", "2023-02-29"):
        assert names.replace(plain) == (plain, 0)
    assert sorted(names.permute(i, 97, "x") for i in range(97)) == list(range(97))
    same = pseudonymise(docs, b"k")
    assert Counter((r.doc_id, r.text) for r in same.collect()) == Counter((r[0], r[1]) for r in _rows())
    assert pseudonymise(none, b"k").collect() == []
