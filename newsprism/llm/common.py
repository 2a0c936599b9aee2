"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsprism.session import keep_batches_small, ship_package
from newsprism.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, keeps a computed column from being computed again by each use,
    and survives the loss of executors.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as it takes to be no column of ``df``, whatever the case of its letters."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_package(df: DataFrame) -> DataFrame:
    """``df``, once the session's Python workers can import this package and get few texts at a time."""
    ship_package(df.sparkSession)
    keep_batches_small(df.sparkSession)
    return df
