"""Keeping the articles table current from the feed as a stream.

``ingest_feed_stream`` reads received posts as a file stream (oldest files
first, a bounded number per micro-batch) and merges every micro-batch into
the versioned articles table.  The merge keeps the newest version per post
and is idempotent, and the stream's checkpoint records which files were
committed, so a stop at any point followed by a restart from the checkpoint
loses nothing and counts nothing twice: a batch that was written but not
committed is simply merged again.

``posts_per_month_stream`` maintains, as a checkpointed streaming
aggregation, the newest (date, author) of every post; each micro-batch's
updated posts are merged into a keyed table from which the per-month,
per-author counts are read.  Both tables are bucketed by post-id range, so
a micro-batch rewrites only the buckets its posts fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.sources import feed
from newsprism.sources.sinks import read_buckets, upsert_buckets
from newsprism.sources.tables import SCHEMAS


def _posts_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["feed_posts"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def ingest_feed_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                       files_per_batch: int = 1, max_batches: int | None = None,
                       bucket_width: int = feed.ARTICLE_BUCKET_WIDTH) -> int:
    """Merge every not yet committed file of ``source_dir`` into the articles table at ``table``.

    Runs until the files present at start are consumed (or ``max_batches``
    micro-batches, to stop early); returns the number of batches merged.
    """
    done = {"n": 0}

    def merge(batch: DataFrame, batch_id: int) -> None:
        feed.upsert_articles(spark, table, batch, bucket_width)
        done["n"] += 1

    query = (
        _posts_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and done["n"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    return done["n"]


def stream_articles(spark: SparkSession, table: str) -> DataFrame:
    """(id, title, content, modified, fetched_at, versions) of the stream-maintained table."""
    return feed.read_articles(spark, table).select(
        "id", "title", "content", "modified", "fetched_at", F.size("seen_modified").cast("bigint").alias("versions")
    )


POST_MONTH_SCHEMA = "id BIGINT, date TIMESTAMP, author BIGINT, rank STRUCT<modified: TIMESTAMP, fetched_at: TIMESTAMP, fetch_id: BIGINT>"


def _read_post_months(spark: SparkSession, table: str) -> DataFrame:
    return read_buckets(spark, table, POST_MONTH_SCHEMA)


def _merge_post_months(stored: DataFrame, latest: DataFrame) -> DataFrame:
    both = stored.unionByName(latest.select("id", "date", "author", "rank"))
    return both.groupBy("id").agg(
        F.max_by(F.struct("date", "author"), F.col("rank")).alias("_v"), F.max("rank").alias("rank")
    ).select("id", "_v.date", "_v.author", "rank")


def count_posts_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                       files_per_batch: int = 1, max_batches: int | None = None,
                       bucket_width: int = feed.ARTICLE_BUCKET_WIDTH) -> int:
    """Streaming per-post newest (date, author), merged per micro-batch into the id-range buckets of ``table``."""
    rank = F.struct(*[F.col(c) for c in feed.VERSION_ORDER])
    latest = (
        _posts_stream(spark, source_dir, files_per_batch)
        .groupBy("id")
        .agg(F.max_by(F.struct("date", "author"), rank).alias("_v"), F.max(rank).alias("rank"))
        .select("id", "_v.date", "_v.author", "rank")
    )
    done = {"n": 0}

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_buckets(spark, table, POST_MONTH_SCHEMA, batch.select("id", "date", "author", "rank"),
                       feed.article_bucket(bucket_width), _merge_post_months)
        done["n"] += 1

    query = (
        latest.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and done["n"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    return done["n"]


def posts_per_month(spark: SparkSession, table: str) -> DataFrame:
    """Distinct posts per UTC month of publication and author, from the stream-maintained table."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return feed.posts_per_month(_read_post_months(spark, table), session_tz=tz)
