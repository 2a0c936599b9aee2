"""Jobs that call a news site, an embedder or a chat model, with made-up services, and the reports beside them."""

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from newsprism.operators import cluster
from newsprism.plans import jobs
from newsprism.sources.crawl import catch_up_feed, crawl_feed, latest_crawl, page_fetcher
from newsprism.workspace import fresh_dir

DAY = dt.datetime(2024, 1, 5)


def _tables(spark, posts, stored):
    """Posts (id, title, content) and stored vectors (post_id, embedding) of one version each."""
    feed = spark.createDataFrame(
        [(i, i, DAY, DAY, DAY, (title,), (content,)) for i, title, content in posts],
        "fetch_id BIGINT, id BIGINT, date TIMESTAMP, modified TIMESTAMP, fetched_at TIMESTAMP, title STRUCT<rendered: STRING>, acf STRUCT<corpo: STRING>",
    )
    vectors = spark.createDataFrame(
        [(i, i, DAY, DAY, "ev-3", text, None) for i, text in stored],
        "vector_id BIGINT, post_id BIGINT, modified TIMESTAMP, embedded_at TIMESTAMP, model STRING, embedding STRING, error STRING",
    )
    return SimpleNamespace(feed_posts=feed, post_vectors=vectors)


def _site(pages, total, broken=None):
    def get(page):
        if page == broken:
            raise OSError("page unavailable")
        posts = [{"id": i, "title": {"rendered": title}, "acf": {"corpo": content}} for i, title, content in pages[page - 1]]
        return len(pages), total, json.dumps(posts)

    return page_fetcher(get)


def test_crawl_keeps_texts_and_replaces_the_earlier_crawl(spark):
    table = fresh_dir(spark, "crawl")
    pages = [[(9, 'A "b"\nç', "<p>x</p>"), (7, None, "")], [(5, "t", None)]]
    rows = {tuple(r) for r in crawl_feed(spark, _site(pages, 3), table).collect()}
    assert rows == {(9, 1, 0, 'A "b"\nç', "<p>x</p>", ""), (7, 1, 1, None, "", ""), (5, 2, 0, "t", None, "")}
    assert [r.id for r in crawl_feed(spark, _site([[(1, "n", "n")]], 1), table).collect()] == [1]
    with pytest.raises(Exception, match="page unavailable"):
        crawl_feed(spark, _site(pages, 3, broken=2), table)
    with pytest.raises(RuntimeError, match="reported 3"):
        crawl_feed(spark, _site([pages[0], [(7, "t", None)]], 3), table)
    assert [r.id for r in latest_crawl(spark, table).collect()] == [1]


def test_crawl_of_an_empty_feed(spark):
    assert crawl_feed(spark, _site([[]], 0), fresh_dir(spark, "crawl")).count() == 0


def test_embeddings_are_asked_for_once_and_failures_again(spark):
    stored = "[" + ", ".join(["0.5"] * 64) + "]"
    t = _tables(spark, [(1, "a", "kept"), (2, "b", "new\nline"), (3, "c", "bad"), (4, None, "no title")], [(1, stored), (2, "[0.5, ")])

    def embedder(fails):
        def embed(texts):
            if fails and any("bad" in text for text in texts):
                raise ValueError("too long")
            return [[float("\n" in text), float(len(text))] for text in texts]

        return embed

    table = fresh_dir(spark, "refresh")
    first = {r.id: r for r in jobs.refresh_embeddings(spark, t, embedder(True), table).collect()}
    assert {i: (r.called, r.error) for i, r in first.items()} == {1: (False, None), 2: (True, None), 3: (True, "too long")}
    assert first[1].embedding == [0.5] * 64 and first[2].embedding[0] == 0 and first[3].embedding is None
    second = {r.id: r for r in jobs.refresh_embeddings(spark, t, embedder(False), table).collect()}
    assert [i for i, r in second.items() if r.called] == [3] and second[3].embedding is not None
    assert all(second[i].embedding == first[i].embedding for i in (1, 2))
    calls = spark.read.parquet(f"{table}/calls").orderBy("finished_at").collect()
    assert [(r.calls, r.failed) for r in calls] == [(2, 1), (1, 0)]


def test_every_cluster_is_asked_about(spark):
    t = _tables(spark, [(i, f"t{i}", f"c{i}") for i in range(1, 9)] + [(9, None, "x")], [])
    assignment = spark.createDataFrame([(i, int(i > 7)) for i in range(1, 10)], "id BIGINT, cluster INT")
    rows = {r.cluster: r for r in jobs.ask_about_clusters(spark, t, assignment, lambda ps: ["\nVagas \n"] * len(ps), fresh_dir(spark, "asked")).collect()}
    picks = cluster.cluster_sample(assignment).where("cluster = 0").orderBy("pick").collect()
    assert rows[0].ids == [r.id for r in picks] and len(rows[0].ids) == 5
    assert sorted(rows[1].ids) == [8, 9] and "c8" in rows[1].prompt and "c1" not in rows[1].prompt
    assert {r.answer for r in rows.values()} == {"Vagas "}


def test_saved_clusters_without_labelled_members_are_listed(spark, monkeypatch):
    from newsprism.plans import runs

    monkeypatch.setattr(cluster.KMeansFit, "load_centres", staticmethod(lambda *_: ([0, 1], [])))
    assigned = spark.createDataFrame([(1, "Vagas", 0), (2, "Eventos", 0)], "id BIGINT, target STRING, cluster INT")
    rows = runs.cluster_themes(spark, SimpleNamespace(centres_path=""), assigned).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [(0, "Eventos", 1, 2), (1, None, 0, 0)]


def test_a_changed_table_changes_the_state_of_its_folder(spark):
    from newsprism.sources.tables import folder_state

    root = fresh_dir(spark, "tables")
    spark.range(3).write.parquet(f"{root}/a.parquet")
    before = folder_state(spark, root)
    assert folder_state(spark, root) == before
    spark.range(3).write.mode("append").parquet(f"{root}/a.parquet")
    assert folder_state(spark, root) != before


def test_catching_up_asks_only_for_incomplete_pages(spark):
    table = fresh_dir(spark, "catch-up")
    asked = lambda run: {(r.page_no, r.arrived) for r in spark.read.parquet(f"{table}/_runs").where(F.col("run") == run).collect()}

    def site(newest, broken=(), size=3):
        ids = list(range(newest, 0, -1))

        def get(page):
            if page in broken:
                raise OSError("page unavailable")
            return -(-newest // size), newest, json.dumps([{"id": i, "title": {"rendered": f"t{i}"}, "acf": None} for i in ids[(page - 1) * size : page * size]])

        return page_fetcher(get, skip=OSError)

    got = catch_up_feed(spark, site(14, broken=(3, 4, 5)), table)
    assert {(r.id, r.run) for r in got.collect()} == {(i, 1) for i in range(9, 15)}
    assert asked(1) == {(1, True), (2, True), (3, False), (4, False), (5, False)}
    # Seven new articles push the stored six to places 8 to 13, on pages 3 to 5; only page 4 is complete.
    got = catch_up_feed(spark, site(21), table)
    assert {(r.id, r.title, r.content, r.target, r.run) for r in got.collect()} == {(i, f"t{i}", None, "", 1 if 9 <= i <= 14 else 2) for i in range(1, 22)}
    assert asked(2) == {(page, True) for page in (1, 2, 3, 5, 6, 7)}
    assert catch_up_feed(spark, site(21), table).count() == 21 and asked(3) == {(1, True)}
    with pytest.raises(RuntimeError, match="no first page"):
        catch_up_feed(spark, site(21, broken=(1,)), table)


def test_catching_up_with_an_empty_feed(spark):
    assert catch_up_feed(spark, _site([[]], 0), fresh_dir(spark, "catch-up")).count() == 0
