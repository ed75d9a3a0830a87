"""Rows exported in a later weekly file than the week they belong to.

Weekly exports carry a few rows from earlier weeks. The controls read whole file sets, so a
late row only matters when files are read one at a time; these reports show how late the
exports run. A file's week is the calendar week (Monday first) holding most of its rows, the
later week on a tie; a row is late when its own week is earlier, by ``weeks_late`` weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardaudit.functions import try_parse_timestamp
from cardaudit.operators.sizing import settled_if_small


def late_rows(df: DataFrame, file_col: str, time_col: str) -> DataFrame:
    """Rows of ``df`` whose week is earlier than their file's week, with both weeks.

    The file weeks come from an aggregate of one row per (file, week), so no file is gathered
    in one task; the per-file pick runs over that small table, which is broadcast after a size check.
    """
    week = F.to_date(F.date_trunc("week", F.col(time_col)))
    weekly = df.where(F.col(time_col).isNotNull()).groupBy(file_col, week.alias("__week")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    pick = Window.partitionBy(file_col).orderBy(F.col("__n").desc(), F.col("__week").desc())
    file_weeks = (
        weekly.withColumn("__rank", F.row_number().over(pick))
        .where(F.col("__rank") == 1)
        .select(file_col, F.col("__week").alias("file_week"))
    )
    rows = df.withColumn("row_week", week)
    return (
        rows.join(settled_if_small(file_weeks), on=file_col, how="inner")
        .where(F.col("row_week") < F.col("file_week"))
        .withColumn("weeks_late", (F.datediff("file_week", "row_week") / 7).cast("int"))
    )


def late_call_arrivals(call_log: DataFrame) -> DataFrame:
    """Call lines exported in a later weekly report than the week the call was made."""
    return late_rows(call_log, "source_file", "started_at").select(
        "source_file", "row_no", "phone", "operator", "started_at", "file_week", "row_week",
        "weeks_late",
    )


def late_status_changes(status_log: DataFrame) -> DataFrame:
    """Card status changes exported in a later weekly file than the week of the change."""
    typed = status_log.withColumn("changed_ts", try_parse_timestamp("changed_at"))
    return late_rows(typed, "source_file", "changed_ts").select(
        "source_file", "row_no", "pan", F.col("changed_ts").alias("changed_at"), "new_status",
        "file_week", "row_week", "weeks_late",
    )
