"""Headed CSV export and import of the articles table that survives any text.

Fields holding quotes, commas or newlines are quoted with quotes doubled,
edge spaces are kept on both sides, a null is written as an unquoted empty
field and an empty string as ``""``, so both come back as they were.
Reading needs ``multiLine``, which makes each file one read task: export
with enough output files for the read to stay parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEWS_SCHEMA = "id BIGINT, title STRING, content STRING, target STRING"

# Read-side null marker: an unquoted empty field is null, a quoted one is "".
_NEVER_IN_TEXT = "\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_news_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_news_csv(spark: SparkSession, path: str, schema: str = NEWS_SCHEMA) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("nullValue", _NEVER_IN_TEXT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
