"""CSV round trip, versioned upserts, append-once sinks and the feed stream."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsprism.sources import csv_io, feed
from newsprism.sources.tables import SCHEMAS
from newsprism.streaming import feed_stream


def test_news_csv_round_trip_keeps_every_field(spark):
    rows = [
        (1, " t ", '<a href="x">a,\nb</a>', ""),
        (2, None, 'quote " and \\ backslash\ttab', ""),
        (3, "", "  edge spaces  ", ""),
        (4, "ação", None, ""),
    ]
    df = spark.createDataFrame(rows, csv_io.NEWS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "news")
    csv_io.write_news_csv(df.repartition(2), path)
    back = {r.id: tuple(r) for r in csv_io.read_news_csv(spark, path).collect()}
    assert back == {r[0]: r for r in rows}


def _posts(spark, rows):
    # Made-up feed items for the test: (fetch_id, id, fetched_at, modified, title).
    data = [
        (f, 1, 1, 0, ts, i, ts, mod, "s", "l", 7, {"rendered": title}, {"corpo": "body " + title})
        for f, i, ts, mod, title in rows
    ]
    df = spark.createDataFrame(data, SCHEMAS["feed_posts"].replace("TIMESTAMP", "STRING"))
    for c in ("fetched_at", "date", "modified"):
        df = df.withColumn(c, F.to_timestamp(c))
    return df


ROWS = [
    (1, 10, "2024-01-01 00:00:00", "2023-01-01 00:00:00", "v1"),
    (2, 10, "2024-01-02 00:00:00", "2023-02-01 00:00:00", "v2"),
    (3, 10, "2024-01-03 00:00:00", "2023-01-15 00:00:00", "late"),
    (3, 10, "2024-01-03 00:00:00", "2023-01-15 00:00:00", "late"),
    (4, 11, "2024-01-01 00:00:00", "2023-03-01 00:00:00", "w1"),
    (5, 12, "2024-01-05 00:00:00", "2023-03-01 00:00:00", "x1"),
]


def test_upsert_equals_batch_ingest_for_any_cut_and_replay(spark):
    posts = _posts(spark, ROWS)
    expect = {r.id: (r.title, r.modified) for r in feed.articles_table(posts).collect()}
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "articles")
    first = posts.where(F.col("fetched_at") < "2024-01-02")
    rest = posts.where(F.col("fetched_at") >= "2024-01-02")
    feed.upsert_articles(spark, table, first)
    feed.upsert_articles(spark, table, rest)
    feed.upsert_articles(spark, table, rest)
    got = {r.id: (r.title, r.modified) for r in feed.read_articles(spark, table).collect()}
    assert got == expect
    assert expect[10][0] == "v2"


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batch_of=st.lists(st.integers(0, 2), min_size=len(ROWS), max_size=len(ROWS)),
    width=st.sampled_from([1, 2, 1 << 16]),
    replay=st.integers(0, 2),
)
def test_any_batching_gives_the_batch_table(spark, batch_of, width, replay):
    posts = _posts(spark, ROWS)
    seen = {}
    for _, post_id, _, modified, _ in ROWS:
        seen.setdefault(post_id, set()).add(modified)
    expect = {
        r.id: (r.title, r.modified, tuple(sorted(seen[r.id])))
        for r in feed.articles_table(posts).collect()
    }
    table = os.path.join(tempfile.mkdtemp(prefix="batches-"), "articles")
    tagged = spark.createDataFrame([(r[0], b) for r, b in zip(ROWS, batch_of)], "fetch_id BIGINT, _batch INT")
    batches = [posts.join(tagged, "fetch_id").where(F.col("_batch") == b).drop("_batch") for b in range(3)]
    for b in batches + batches[replay:replay + 1]:
        feed.upsert_articles(spark, table, b, bucket_width=width)
    got = {
        r.id: (r.title, r.modified, tuple(str(m) for m in r.seen_modified))
        for r in feed.read_articles(spark, table).collect()
    }
    assert got == expect


def test_uncommitted_version_is_invisible_and_replay_lands(spark):
    posts = _posts(spark, ROWS)
    table = os.path.join(tempfile.mkdtemp(prefix="crash-"), "articles")
    first = posts.where(F.col("id") != 12)
    feed.upsert_articles(spark, table, first, bucket_width=2)
    before = sorted(tuple(r) for r in feed.read_articles(spark, table).select("id", "title").collect())
    # A batch that died after writing its rows but before committing its manifest.
    orphan = feed.merge_articles(spark.createDataFrame([], feed.ARTICLE_SCHEMA), posts.where(F.col("id") == 12))
    orphan.withColumn("_bucket", feed.article_bucket(2)).write.partitionBy("_bucket").parquet(f"{table}/v000000002-dead")
    assert sorted(tuple(r) for r in feed.read_articles(spark, table).select("id", "title").collect()) == before
    feed.upsert_articles(spark, table, posts.where(F.col("id") == 12), bucket_width=2)
    after = {r.id: r.title for r in feed.read_articles(spark, table).collect()}
    assert after == {10: "v2", 11: "w1", 12: "x1"}


def test_stale_fetches_flags_late_versions(spark):
    out = feed.stale_fetches(_posts(spark, ROWS)).collect()
    assert [(r.fetch_id, str(r.newest_seen)) for r in out] == [(3, "2023-02-01 00:00:00")]


def test_stream_restart_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    posts = _posts(spark, ROWS)
    for day in ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05"]:
        posts.where(F.to_date("fetched_at") == day).coalesce(1).write.mode("append").parquet(src)
    feed_stream.ingest_feed_stream(spark, src, table, ckpt, max_batches=2)
    feed_stream.ingest_feed_stream(spark, src, table, ckpt)
    got = {r.id: (r.title, r.versions) for r in feed_stream.stream_articles(spark, table).collect()}
    assert got == {10: ("v2", 3), 11: ("w1", 1), 12: ("x1", 1)}


def test_resume_point_is_first_missing_page(spark):
    runs = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", "stopped", 1), (2, "2024-01-02 00:00:00", "stopped", 1),
         (3, "2024-01-03 00:00:00", "completed", 3), (4, "2024-01-04 00:00:00", "completed", 1)],
        "crawl_id BIGINT, started_at STRING, status STRING, first_page INT",
    ).withColumn("started_at", F.to_timestamp("started_at"))
    pages = spark.createDataFrame(
        [(1, 1, 200), (1, 2, 200), (1, 4, 200), (1, 3, 503), (2, 1, 500), (2, 2, 200)],
        "crawl_id BIGINT, page_no INT, status INT",
    )
    out = {r.crawl_id: (r.resume_page, r.pages_done, r.resumed_by) for r in feed.crawl_resume_point(runs, pages).collect()}
    assert out == {1: (3, 2, 3), 2: (1, 0, 4)}
