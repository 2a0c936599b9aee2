"""Spelling variants against plain comparison of all words."""

import random

from newsprism.llm.spelling import near_words, spelling_forms, telling_grams, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def made_up_words(n: int, letters: str = "abé") -> list[str]:
    rng = random.Random(5)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(n)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"})


def test_all_pairs_one_edit_apart_are_found(spark):
    words = made_up_words(900)
    table = spark.createDataFrame([(word, 1) for word in words], "word STRING, n BIGINT")
    found = [(r.a, r.b) for r in near_words(table).collect()]
    assert len(found) == len(set(found))
    assert {frozenset(pair) for pair in found} == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_words_one_edit_apart_share_a_telling_gram_whatever_is_frequent():
    words, rng = made_up_words(250), random.Random(2)
    grams = sorted({(word + "$")[i:j] for word in words for i in range(len(word)) for j in range(i + 2, len(word) + 2)})
    for _ in range(5):
        frequent = {gram: rng.randint(33, 99) for gram in rng.sample(grams, len(grams) // 2)}
        for a in words:
            for b in words:
                if len(a) <= len(b) and one_edit(a, b):
                    longest = min(8, len(a) - 1)
                    assert set(telling_grams(a, frequent, longest)) & set(telling_grams(b, frequent, longest)), (a, b)


def test_forms_lead_to_the_commonest_word(spark):
    rows = [("palavra", 500, 1), ("palvra", 50, 2), ("plvra", 5, 3), ("palavrs", 101, 4), ("calma", 9, 5), ("palma", 9, 6), (None, 7, 7)]
    table = spark.createDataFrame(rows, "word STRING, n BIGINT, form INT")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_forms(table).collect()}
    assert got == {
        "palavra": (500, 2, None, None, "palavra"),
        "palvra": (50, 2, "palavra", 500, "palavra"),
        "plvra": (5, 1, "palvra", 50, "palavra"),
        "palavrs": (101, 1, None, None, "palavrs"),
        "calma": (9, 1, None, None, "calma"),
        "palma": (9, 1, None, None, "palma"),
    }
    assert spelling_forms(table.where("false")).count() == 0


def test_equally_frequent_neighbours_are_taken_in_code_point_order(spark):
    table = spark.createDataFrame([("abcdef", 1), ("abcdeg", 5), ("abcdez", 5), ("abcdeé", 5)], "word STRING, n BIGINT")
    assert {r.word: r.form for r in spelling_forms(table).collect()}["abcdef"] == "abcdeg"


def test_words_of_whole_texts_are_counted(spark):
    long = "Übermaß casa1casa " * 50_000
    rows = [("Édition édition EDITION",), (None,), ("",), ("aé日本語édition",), (long,), (long,)]
    got = {r.word: r.n for r in word_counts(spark.createDataFrame(rows, "text STRING"), shortest=4).collect()}
    assert got == {"Édition": 1, "édition": 2, "edition": 1, "Übermaß": 100_000, "casa": 200_000}
