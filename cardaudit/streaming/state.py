"""Batch-keyed, append-only state folders for ``foreachBatch`` jobs.

Every attempt of micro-batch ``n`` writes a new folder ``{root}/{n:012d}-{attempt}``; attempt
ids sort by time and Spark marks a finished write with ``_SUCCESS``. Readers take, per batch,
the newest finished attempt, and only batches before the current one, so a batch replayed after
a failure sees exactly the state it saw the first time and its new attempt supersedes the old
one. Nothing is ever deleted: retention of old attempts is left to the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardaudit.sources.reports import new_run_id

LEAST_FILES = 8
MOST_BATCHES = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def files_per_batch(spark: SparkSession, landing: str) -> int:
    """How many files a batch takes, so that those in ``landing`` need ``MOST_BATCHES`` at most.

    Every batch reads growing tables anew and publishes a whole report. A long backlog in batches
    of a fixed number of files would do both ever more often, at a cost that grows with its square.
    """
    fs, p, _ = _fs(spark, landing)
    files = sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(p) or [])
    return max(LEAST_FILES, -(-files // MOST_BATCHES))


def batch_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of its newest finished attempt below ``root``."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        head, _, _ = name.partition("-")
        if not head.isdigit():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[int(head)] = f"{root.rstrip('/')}/{name}"
    return found


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Save ``df`` as a new attempt of ``batch_id``; returns the folder written."""
    path = f"{root.rstrip('/')}/{batch_id:012d}-{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """Union of the finished batch outputs (only those with an id below ``before``)."""
    folders = batch_folders(spark, root)
    paths = [f for b, f in sorted(folders.items()) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(
    spark: SparkSession, root: str, schema: T.StructType | None = None, before: int | None = None
) -> DataFrame:
    """The newest finished batch output (below ``before``); empty when there is none."""
    folders = batch_folders(spark, root)
    ids = [b for b in folders if before is None or b < before]
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"nothing published below {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folders[max(ids)])
