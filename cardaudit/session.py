"""Session helpers: shared work folders and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Reports, stream checkpoints and staged tables go below it, so that every executor and a
    restarted driver see the same files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; the jobs need a shared folder for their output"
            )
        # A single-machine session has no shared storage to name; a private folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardaudit-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for ``parts`` below the shared work root."""
    return "/".join([work_root(spark), "cardaudit", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared work root."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow windows-1251 in the CSV reader and writer (Spark 4 rejects it otherwise)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
