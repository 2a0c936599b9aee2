"""The paged feed: received post objects, responses and crawl runs.

A post arrives many times: at page boundaries, in refresh crawls, as exact
copies from retried writes and, late, as an older version than one already
received.  ``current_articles`` collapses all of that into one row per post,
the version with the greatest ``modified`` (ties: greatest ``fetched_at``,
then greatest ``fetch_id``).  It is one partial aggregation: each task keeps
one candidate per post before the shuffle, so a post fetched a million
times still costs one row of shuffle per task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators.windows import prefix_scan

VERSION_ORDER = ("modified", "fetched_at", "fetch_id")


def _latest_by(df: DataFrame, key: str, order: tuple[str, ...], keep: list[str]) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in keep])
    rank = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(F.max_by(payload, rank).alias("_p")).select(key, "_p.*")


def flatten_title_content(df: DataFrame) -> DataFrame:
    """Plain ``title`` and ``content`` from the nested structs; a null struct gives null."""
    return df.withColumn("title", F.col("title.rendered")).withColumn("content", F.col("acf.corpo"))


def current_articles(feed_posts: DataFrame) -> DataFrame:
    """One row per post id, its newest version: id, title, content, date, modified, author, fetched_at, fetch_id."""
    keep = ["title", "acf", "date", "modified", "author", "fetched_at", "fetch_id", "crawl_id", "slug", "link"]
    latest = _latest_by(feed_posts, "id", VERSION_ORDER, keep)
    return flatten_title_content(latest).drop("acf")


CORPUS_COLUMNS = ("title", "content", "date", "modified", "author", "fetched_at")
_SOURCE_OF = {"title": "title", "content": "acf"}


def corpus(feed_posts: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """The article corpus: id plus ``columns`` (default: title, content, date, modified, author, fetched_at).

    Only the requested columns travel through the aggregation, so the scan
    reads and the shuffle moves nothing else.
    """
    cols = list(columns or CORPUS_COLUMNS)
    unknown = set(cols) - set(CORPUS_COLUMNS)
    if unknown:
        raise ValueError(f"unknown corpus columns: {sorted(unknown)}")
    sources = list(dict.fromkeys(_SOURCE_OF.get(c, c) for c in cols))
    latest = _latest_by(feed_posts, "id", VERSION_ORDER, sources)
    if "title" in cols:
        latest = latest.withColumn("title", F.col("title.rendered"))
    if "content" in cols:
        latest = latest.withColumn("content", F.col("acf.corpo"))
    return latest.select("id", *cols)


def flatten_posts(feed_posts: DataFrame) -> DataFrame:
    """One row per received item (copies of a retried write count once), text untouched."""
    distinct = feed_posts.dropDuplicates(["fetch_id"])
    return flatten_title_content(distinct).select(
        "fetch_id", "id", "crawl_id", "page_no", "position", "title", "content",
        F.lit("").alias("target"),
    )


def articles_table(feed_posts: DataFrame) -> DataFrame:
    """The current articles table: raw title and content, an empty target, version columns."""
    return corpus(feed_posts, CORPUS_COLUMNS).select(
        "id", "title", "content", F.lit("").alias("target"), "date", "modified", "author", "fetched_at"
    )


def null_field_counts(articles: DataFrame) -> DataFrame:
    """How many current articles lack a title or a body."""
    return articles.agg(
        F.count("*").alias("articles"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("content").isNull()).alias("null_content"),
    )


def article_version_history(feed_posts: DataFrame) -> DataFrame:
    """One row per (id, modified): first/last receipt, distinct fetches, its text and whether it is current."""
    first = F.struct("fetched_at", "fetch_id")
    versions = feed_posts.groupBy("id", "modified").agg(
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.countDistinct("fetch_id").alias("fetches"),
        F.min_by(F.struct(F.col("title.rendered").alias("title"), F.col("acf.corpo").alias("content")), first).alias("_t"),
    )
    newest = feed_posts.groupBy("id").agg(F.max("modified").alias("_newest"))
    return (
        versions.join(newest, "id")
        .select(
            "id", "modified", "first_fetched", "last_fetched", "fetches",
            F.col("_t.title").alias("title"), F.col("_t.content").alias("content"),
            (F.col("modified") == F.col("_newest")).alias("is_current"),
        )
    )


def stale_fetches(feed_posts: DataFrame) -> DataFrame:
    """Fetched rows older than a version of the same post received strictly earlier.

    The running maximum of ``modified`` per post in ``fetched_at`` order is a
    distributed prefix scan, so a post with a huge number of fetches is split
    across tasks instead of landing in one window partition.
    """
    distinct = feed_posts.select("fetch_id", "id", "fetched_at", "modified").dropDuplicates(["fetch_id"])
    scanned = prefix_scan(
        distinct.withColumn("_m", F.unix_micros("modified")),
        key="id",
        order=[F.col("fetched_at").asc()],
        peer_cols=["fetched_at"],
        aggs={"_prev": ("_m", "max")},
        mode="peers_exclusive",
    )
    return scanned.where(F.col("_prev").isNotNull() & (F.col("_m") < F.col("_prev").cast("bigint"))).select(
        "fetch_id", "id", "fetched_at", "modified",
        F.timestamp_micros(F.col("_prev").cast("bigint")).alias("newest_seen"),
    )


def crawl_page_audit(feed_pages: DataFrame, feed_posts: DataFrame) -> DataFrame:
    """Per (crawl, page): attempts, success, reported and landed item counts, parsed page total."""
    ok_first = F.struct((F.col("status") == 200).alias("ok"), F.col("requested_at"), F.col("response_id"))
    pages = feed_pages.groupBy("crawl_id", "page_no").agg(
        F.count("*").alias("attempts"),
        F.max((F.col("status") == 200)).alias("ok"),
        F.max_by(
            F.struct(F.col("item_count").alias("items"), F.col("total_pages").alias("tp"), (F.col("status") == 200).alias("is_ok")),
            ok_first,
        ).alias("_r"),
    )
    landed = (
        feed_posts.select("crawl_id", "page_no", "fetch_id")
        .groupBy("crawl_id", "page_no")
        .agg(F.countDistinct("fetch_id").alias("landed"))
    )
    items = F.when(F.col("_r.is_ok"), F.col("_r.items"))
    tp = F.when(F.col("_r.is_ok"), F.col("_r.tp"))
    header = F.when(tp.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(tp).try_cast("int"))
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return (
        pages.join(landed, ["crawl_id", "page_no"], "left")
        .select(
            "crawl_id", "page_no", "attempts", "ok",
            items.alias("items"),
            landed_n.alias("landed"),
            (F.col("ok") & F.coalesce(items == landed_n, F.lit(False))).alias("complete"),
            header.alias("header_pages"),
        )
    )


def crawl_resume_point(crawl_runs: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """For each stopped crawl: the first page a restart must fetch, and the run that resumed there.

    The resume page is the smallest positive page number without a good
    response: 1 when page 1 failed, else the least g + 1 over good pages g
    whose successor is not good.  That is an anti-join and a minimum, so a
    crawl with millions of pages is never sorted in one task.
    """
    stopped = crawl_runs.where(F.col("status") == "stopped").select("crawl_id", "started_at")
    good = feed_pages.where((F.col("status") == 200) & (F.col("page_no") >= 1)).select("crawl_id", "page_no").distinct()
    after = good.select("crawl_id", (F.col("page_no") + 1).alias("page_no"))
    gaps = after.join(good, ["crawl_id", "page_no"], "left_anti")
    first_gap = gaps.groupBy("crawl_id").agg(F.min("page_no").alias("_gap"))
    has_first = good.where(F.col("page_no") == 1).select("crawl_id", F.lit(True).alias("_has_first"))
    resume = (
        stopped.join(has_first, "crawl_id", "left")
        .join(first_gap, "crawl_id", "left")
        .withColumn(
            "resume_page",
            F.when(F.col("_has_first").isNull(), F.lit(1)).otherwise(F.col("_gap")).cast("int"),
        )
    )
    later = crawl_runs.select(
        F.col("crawl_id").alias("_by"), F.col("started_at").alias("_s"), F.col("first_page").alias("_fp")
    )
    cand = resume.join(
        later, (later["_fp"] == resume["resume_page"]) & (later["_s"] > resume["started_at"]), "left"
    )
    best = cand.groupBy("crawl_id", "resume_page").agg(
        F.min_by(F.col("_by"), F.struct(F.col("_s"), F.col("_by"))).alias("resumed_by")
    )
    return best.select(
        "crawl_id", "resume_page", (F.col("resume_page") - 1).cast("int").alias("pages_done"), "resumed_by"
    )


def posts_per_month(articles: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Distinct posts per UTC publication month and author over a current-articles table."""
    month = F.from_utc_timestamp(F.date_trunc("month", F.to_utc_timestamp("date", session_tz)), session_tz)
    return articles.groupBy(month.alias("month"), F.col("author")).agg(F.countDistinct("id").alias("posts"))


# ---------------------------------------------------------------- articles table

_LOG = logging.getLogger(__name__)

ARTICLE_COLUMNS = ["id", "title", "content", "date", "modified", "author", "fetched_at", "fetch_id", "seen_modified"]
ARTICLE_SCHEMA = (
    "id BIGINT, title STRING, content STRING, date TIMESTAMP, modified TIMESTAMP, author BIGINT, "
    "fetched_at TIMESTAMP, fetch_id BIGINT, seen_modified ARRAY<TIMESTAMP>"
)


def ingest_articles(spark: SparkSession, feed_posts: DataFrame, feed_pages: DataFrame, out: str) -> DataFrame:
    """Write the current articles table, the page-count mismatches and the null-field counts under ``out``.

    The articles table depends only on the set of received rows, so a rerun
    after a stopped crawl (with the rows received so far plus the new ones)
    writes the same table again, without duplicates.
    """
    audit = crawl_page_audit(feed_pages, feed_posts)
    mismatches = audit.where(F.col("ok") & ~F.col("complete"))
    mismatches.write.mode("errorifexists").parquet(f"{out}/page_mismatches")
    n_bad = spark.read.parquet(f"{out}/page_mismatches").count()
    if n_bad:
        _LOG.warning("%d feed pages landed a different number of posts than the feed reported", n_bad)
    table = articles_table(feed_posts)
    table.write.mode("errorifexists").parquet(f"{out}/articles")
    written = spark.read.parquet(f"{out}/articles")
    null_field_counts(written).write.mode("errorifexists").parquet(f"{out}/null_counts")
    return written


def _batch_latest(posts: DataFrame) -> DataFrame:
    seen = F.array_sort(F.collect_set("modified"))
    payload = F.struct("title", "acf", "date", "modified", "author", "fetched_at", "fetch_id")
    rank = F.struct(*[F.col(c) for c in VERSION_ORDER])
    latest = posts.groupBy("id").agg(F.max_by(payload, rank).alias("_p"), seen.alias("seen_modified"))
    flat = latest.select("id", "_p.*", "seen_modified")
    return flatten_title_content(flat).select(*ARTICLE_COLUMNS)


# Consecutive post ids per bucket of the articles table; feeds number posts in order.
ARTICLE_BUCKET_WIDTH = 1 << 16


def article_bucket(width: int = ARTICLE_BUCKET_WIDTH) -> F.Column:
    return F.floor(F.col("id") / F.lit(width)).cast("bigint")


def read_articles(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of an articles table (empty if nothing was committed)."""
    from newsprism.sources.sinks import read_buckets

    return read_buckets(spark, table, ARTICLE_SCHEMA)


def _merge_latest(stored: DataFrame, latest: DataFrame) -> DataFrame:
    both = stored.select(*ARTICLE_COLUMNS).unionByName(latest.select(*ARTICLE_COLUMNS))
    payload = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS if c not in ("id", "seen_modified")])
    rank = F.struct(*[F.col(c) for c in VERSION_ORDER])
    merged = both.groupBy("id").agg(
        F.max_by(payload, rank).alias("_p"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_modified")))).alias("seen_modified"),
    )
    return merged.select("id", "_p.*", "seen_modified").select(*ARTICLE_COLUMNS)


def merge_articles(stored: DataFrame, batch_posts: DataFrame) -> DataFrame:
    """Newest version per id over the stored table and a batch of received rows.

    A batch row wins only with a greater (modified, fetched_at, fetch_id);
    ids new to the table are added and nothing is removed.  Repeated rows
    and replayed batches change nothing.
    """
    return _merge_latest(stored, _batch_latest(batch_posts))


def upsert_articles(spark: SparkSession, table: str, batch_posts: DataFrame,
                    bucket_width: int = ARTICLE_BUCKET_WIDTH) -> DataFrame:
    """Merge a batch of received posts into the articles table at ``table`` and commit a new version.

    The table is split into ranges of ``bucket_width`` post ids; the batch
    rewrites only the ranges it touches (new posts land in the newest).
    Readers take the latest committed version, so a crash before the commit
    leaves the previous version in force, and replaying a batch commits
    identical rows.
    """
    from newsprism.sources.sinks import upsert_buckets

    upsert_buckets(spark, table, ARTICLE_SCHEMA, _batch_latest(batch_posts), article_bucket(bucket_width), _merge_latest)
    return read_articles(spark, table)
