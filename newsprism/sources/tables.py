"""Declared schemas and readers for the workload's input tables.

Inputs are read with declared schemas rather than inferred ones, so a
changed file fails loudly instead of silently re-typing a column.  The
feed's nested ``title`` and ``acf`` structs are part of the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "feed_posts": (
        "fetch_id BIGINT, crawl_id BIGINT, page_no INT, position INT, fetched_at TIMESTAMP, "
        "id BIGINT, date TIMESTAMP, modified TIMESTAMP, slug STRING, link STRING, author BIGINT, "
        "title STRUCT<rendered: STRING>, acf STRUCT<corpo: STRING>"
    ),
    "feed_pages": (
        "response_id BIGINT, crawl_id BIGINT, page_no INT, per_page INT, requested_at TIMESTAMP, "
        "status INT, total_pages STRING, total_items STRING, item_count INT"
    ),
    "crawl_runs": (
        "crawl_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, status STRING, "
        "first_page INT, last_page INT, endpoint STRING"
    ),
    "gold_labels": "gold_id BIGINT, title STRING, content STRING, target STRING, labelled_at TIMESTAMP",
    "post_vectors": (
        "vector_id BIGINT, post_id BIGINT, modified TIMESTAMP, embedded_at TIMESTAMP, "
        "model STRING, embedding STRING, error STRING"
    ),
    "stop_words": "word STRING",
    "lemma_lexicon": "form STRING, lemma STRING",
    "themes": "theme STRING, code INT, description STRING",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        from newsprism.session import keep_batches_small, ship_package

        ship_package(spark)
        keep_batches_small(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def folder_state(spark: SparkSession, root: str) -> tuple[tuple[str, int, int], ...]:
    """Name, bytes and time of change of everything in ``root``: equal as long as no table changes."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted(
        (entry.getPath().getName(), files.getContentSummary(entry.getPath()).getLength(), entry.getModificationTime())
        for entry in files.listStatus(path)
    ))
