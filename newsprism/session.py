"""A SparkSession configured for the library's jobs.

On a cluster, pass the cluster's own settings; ``build_session`` only fills
in what the jobs rely on: UTC session time, adaptive execution with skew
splitting, Arrow batches for pandas UDFs, and the package shipped to Python
workers.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

#: Setting for the rows that a Python worker gets at a time, and its value for rows that hold whole articles.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    BATCH_SETTING: str(BATCH_ROWS),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "newsprism", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def package_root() -> str:
    """Folder holding the ``newsprism`` package, for ``addPyFile`` on a cluster."""
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def keep_batches_small(spark: SparkSession) -> None:
    """Send articles to Python workers in batches of ``BATCH_ROWS``, unless the session sets another number.

    A worker holds a batch with its tokens or term weights at once, so Spark's default of 10,000 rows costs it
    twenty times as much memory as soon as partitions are that large.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def ship_package(spark: SparkSession) -> None:
    """Make ``newsprism`` importable by the session's Python workers (once per application).

    The package is zipped on the driver and added with ``addPyFile``, which
    copies it to every executor; this is what ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="newsprism-pkg-")
    base = os.path.join(folder, "newsprism")
    archive = shutil.make_archive(base, "zip", package_root(), "newsprism")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
