"""The card status log as an archive in one order, in which a card is found by its files' index.

A run saves the whole log as several files, each an unbroken stretch of the order, and an index with
every file's first and last card and its place. Looking up a card reads the index and opens only the files
that can hold the card. Archive and index lie in one run folder and count from the moment it is marked
complete, so a rerun replaces both together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardaudit.functions import try_parse_timestamp
from cardaudit.operators.sizing import broadcast_if_small
from cardaudit.operators.transforms import insert_column, sort_history
from cardaudit.plans.statuses import TIE_BREAK
from cardaudit.sources.reports import latest_run, mark_complete, new_run_id, run_dir

MAX_FILES = 200_000


def save_archive(spark: SparkSession, status_log: DataFrame, root: str) -> None:
    """Save the log by card, newest change first, with its index, as a new run below ``root``.

    Cards descend and rows without a card come last. A card with a long history may fill many files. Times that
    do not parse become null and stand behind the card's other rows.
    """
    folder = run_dir(root, new_run_id())
    typed = status_log.withColumn("changed_at", try_parse_timestamp("changed_at"))
    ordered = sort_history(typed, ["pan"], "changed_at", TIE_BREAK)
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/history")

    saved = spark.read.parquet(f"{folder}/history").select("pan", "at", F.col("_metadata.file_name").alias("file"))
    files = saved.groupBy("file").agg(
        F.max("pan").alias("first_pan"), F.min("pan").alias("last_pan"),
        F.bool_or(F.col("pan").isNull()).alias("without_pan"), F.min("at").alias("first_at"), F.count("*").alias("n_rows"),
    )
    # One row per file.
    earlier = Window.orderBy("first_at").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("rows_before", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)))
    files.coalesce(1).write.parquet(f"{folder}/index")
    mark_complete(spark, folder)


def _with_positions(rows: DataFrame, index: DataFrame) -> DataFrame:
    rows = rows.select("*", F.col("_metadata.file_name").alias("file"))
    places = broadcast_if_small(index.select("file", "first_at", "rows_before"), MAX_FILES)
    position = F.col("at") - F.col("first_at") + F.col("rows_before") + 1
    columns = [c for c in rows.columns if c not in ("at", "file")]
    return insert_column(rows.join(places, "file"), 0, "position", position).select("position", *columns)


def _newest(spark: SparkSession, root: str) -> str:
    folder = latest_run(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete archive below {root}")
    return folder


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the newest archive with its ``position`` in the order, from 1."""
    folder = _newest(spark, root)
    return _with_positions(spark.read.parquet(f"{folder}/history"), spark.read.parquet(f"{folder}/index"))


def card_history(spark: SparkSession, root: str, pan: str) -> DataFrame:
    """One card's changes with their positions; only files whose cards enclose it are opened."""
    folder = _newest(spark, root)
    index = spark.read.parquet(f"{folder}/index")
    files = [row.file for row in index.where((F.col("first_pan") >= pan) & (F.col("last_pan") <= pan)).collect()]
    schema = spark.read.parquet(f"{folder}/history").schema
    if not files:
        return spark.createDataFrame([], read_archive(spark, root).schema)
    rows = spark.read.schema(schema).parquet(*[f"{folder}/history/{file}" for file in files])
    return _with_positions(rows.where(F.col("pan") == pan), index)
