"""Joins to the labelled set, deduplication, ordering and reproducible splits."""

from newsprism.operators import curate


def test_exclude_labelled_null_matches_null(spark):
    corpus = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id INT, content STRING")
    gold = spark.createDataFrame([("x",), (None,)], "content STRING")
    assert [r.id for r in curate.exclude_labelled(corpus, gold).collect()] == [3]
    assert sorted(r.id for r in curate.restrict_to_labelled(corpus, gold).collect()) == [1, 2]


def test_dedup_first_keeps_lowest_id_and_counts(spark):
    df = spark.createDataFrame([(2, "a"), (1, "a"), (3, "b"), (4, None), (5, None)], "id INT, content STRING")
    out = {r.id: r.copies for r in curate.dedup_first(df).collect()}
    assert out == {1: 2, 3: 1, 4: 2}
    again = curate.dedup_first(curate.dedup_first(df).drop("copies"))
    assert sorted(r.id for r in again.collect()) == [1, 3, 4]


def test_split_eleven_rows_gives_two_test_rows_under_any_partitioning(spark):
    df = spark.createDataFrame([(i, "Vagas") for i in range(11)], "gold_id BIGINT, target STRING")
    a = {r.gold_id: r.split for r in curate.train_test_split(df).collect()}
    b = {r.gold_id: r.split for r in curate.train_test_split(df.repartition(5)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 2


def test_split_matches_brute_force(spark):
    import hashlib
    import math

    ids = list(range(1000, 1437))
    df = spark.createDataFrame([(i,) for i in ids], "gold_id BIGINT")
    got = {r.gold_id for r in curate.train_test_split(df).where("split = 'test'").collect()}
    ranked = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert got == set(ranked[: math.ceil(0.1 * len(ids))])


def test_align_gold_pairs_first_of_each_side(spark):
    corpus = spark.createDataFrame([(5, "c"), (3, "c"), (7, "d")], "id INT, content STRING")
    gold = spark.createDataFrame([(11, "c", "Vagas"), (10, "c", "Eventos"), (12, "e", "Vagas")],
                                 "gold_id INT, content STRING, target STRING")
    rows = curate.align_gold(corpus, gold).collect()
    assert [(r.id, r.gold_id, r.target) for r in rows] == [(3, 10, "Eventos")]
