"""Downloading the paged news feed as a Spark job.

A fetcher turns a DataFrame of page numbers into one of replies, so pages are
requested by many tasks at once.  ``page_fetcher`` makes one from a function
that gets a single page.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.sources.sinks import path_exists
from newsprism.workspace import materialize

REPLY = "page_no INT, total_pages INT, total_items BIGINT, body STRING"
POSTS = "array<struct<id: bigint, title: struct<rendered: string>, acf: struct<corpo: string>>>"

Fetcher = Callable[[DataFrame], DataFrame]


def page_fetcher(get: Callable[[int], tuple[int, int, str]], skip: type[Exception] | tuple = ()) -> Fetcher:
    """``get`` gives a page's (page count, article count, JSON array of posts) or raises, which ends the crawl.

    A page that raises one of the exceptions in ``skip`` gives no reply instead.
    """

    def run(batches):
        for pages in batches:
            replies = []
            for page in pages["page_no"].tolist():
                try:
                    replies.append((page, *get(page)))
                except skip:
                    continue
            yield pd.DataFrame(replies, columns=["page_no", "total_pages", "total_items", "body"])

    return lambda pages: pages.mapInPandas(run, REPLY)


def crawl_feed(spark: SparkSession, fetch: Fetcher, table: str) -> DataFrame:
    """Download every page of the feed; the result takes the place of the table's earlier crawl.

    The first reply tells how many pages and articles there are.  A page that fails, or articles
    that are missing or repeated at the end, raise before anything is stored.  Each crawl has a
    folder of its own below ``table`` and a row in its log with the number of articles received.
    """
    page = F.col("id").cast("int").alias("page_no")
    first = materialize(fetch(spark.range(1, 2).select(page)))
    head = first.select("total_pages", "total_items").first()
    if head is None:
        raise RuntimeError("the feed gave no first page")
    replies = first.unionByName(fetch(spark.range(2, max(2, head["total_pages"] + 1)).select(page)))
    posts = replies.select("page_no", F.posexplode(F.from_json("body", POSTS)).alias("position", "post"))
    rows = materialize(posts.select(
        "post.id", "page_no", "position", F.col("post.title.rendered").alias("title"),
        F.col("post.acf.corpo").alias("content"), F.lit("").alias("target"),
    ))
    received, distinct = rows.agg(F.count("*"), F.countDistinct("id")).first()
    if not received == distinct == head["total_items"]:
        raise RuntimeError(f"the feed reported {head['total_items']} articles; {received} came, {distinct} of them different")
    number = _latest(spark, table) + 1
    rows.write.mode("errorifexists").parquet(f"{table}/crawl={number}")
    log = spark.createDataFrame([(number, received)], "crawl INT, articles BIGINT").withColumn("stored_at", F.current_timestamp())
    log.coalesce(1).write.mode("append").parquet(f"{table}/_crawls")
    return latest_crawl(spark, table)


def catch_up_feed(spark: SparkSession, fetch: Fetcher, table: str) -> DataFrame:
    """Add the articles that ``table`` lacks, asking only for page 1 and pages that hold missing ones; returns all articles.

    The feed lists its newest articles first, so an article keeps its place when counted from the end of the list.  The places of the stored articles
    thus tell which of today's pages are incomplete.  Pages that give no reply are left for the next run.  If all replied and articles are still missing, the list has changed
    elsewhere, and the other pages are asked too.  ``run`` is the number of the run that received the article.  The pages that a run asked for are in the table's
    log, ``_runs``; a run that is not in it has stored nothing.
    """
    run = 1 + (spark.read.parquet(f"{table}/_runs").agg(F.max("run")).first()[0] if path_exists(spark, f"{table}/_runs") else 0)
    stored = _runs_before(spark, table, run)
    first = materialize(fetch(spark.createDataFrame([(1,)], "page_no INT")))
    head = first.select("total_pages", "total_items", F.size(F.from_json("body", POSTS)).alias("size")).first()
    if head is None:
        raise RuntimeError("the feed gave no first page")
    place = F.col("total_items") - (F.col("page_no") - 1) * F.lit(head["size"]) - F.col("position")

    def posts_of(replies: DataFrame) -> DataFrame:
        posts = replies.select("page_no", "total_items", F.posexplode(F.from_json("body", POSTS)).alias("position", "post"))
        return posts.select("post.id", F.col("post.title.rendered").alias("title"), F.col("post.acf.corpo").alias("content"), F.lit("").alias("target"), place.alias("from_end"))

    pages = spark.range(2, max(2, head["total_pages"] + 1)).select(F.col("id").cast("int").alias("page_no"))
    full = (F.floor((head["total_items"] - F.col("from_end")) / max(1, head["size"])) + 1).cast("int")
    known = stored.select("from_end").distinct().groupBy(full.alias("page_no")).agg(F.count("*").alias("held"))
    due = F.least(F.lit(head["size"]), F.lit(head["total_items"]) - (F.col("page_no") - 1) * head["size"])
    wanted = materialize(pages.join(known, "page_no", "left").where(F.coalesce("held", F.lit(0)) < due).select("page_no"))
    replies = materialize(first.unionByName(fetch(wanted)))
    asked = wanted.unionByName(first.select("page_no"))
    if replies.count() == asked.count() and stored.select("id").union(posts_of(replies).select("id")).distinct().count() < head["total_items"]:
        others = pages.join(wanted, "page_no", "left_anti")
        replies, asked = materialize(replies.unionByName(fetch(others))), asked.unionByName(others)
    fresh = posts_of(replies).dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti")
    fresh.select("id", "title", "content", "target", "from_end", F.lit(run).alias("run")).write.mode("overwrite").parquet(f"{table}/articles-{run}")
    log = asked.join(replies.select("page_no", F.lit(True).alias("_came")), "page_no", "left")
    log.select(F.lit(run).alias("run"), "page_no", F.col("_came").isNotNull().alias("arrived")).coalesce(1).write.mode("append").parquet(f"{table}/_runs")
    return _runs_before(spark, table, run + 1).drop("from_end")


def _runs_before(spark: SparkSession, table: str, run: int) -> DataFrame:
    schema = "id BIGINT, title STRING, content STRING, target STRING, from_end BIGINT, run INT"
    if run == 1:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/articles-{n}" for n in range(1, run)])


def latest_crawl(spark: SparkSession, table: str) -> DataFrame:
    """The articles of the newest complete crawl."""
    return spark.read.parquet(f"{table}/crawl={_latest(spark, table)}")


def _latest(spark: SparkSession, table: str) -> int:
    if not path_exists(spark, f"{table}/_crawls"):
        return 0
    return spark.read.parquet(f"{table}/_crawls").agg(F.max("crawl")).first()[0] or 0
