"""Size checks before a broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardaudit.session import work_root


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unchanged, and the optimizer plans a shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def settled_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """:func:`broadcast_if_small` of an aggregate that is computed at once and checkpointed.

    For small results of a long scan, such as one row per file: the scan runs a single time.
    """
    work_root(df.sparkSession)  # makes sure that there is a checkpoint folder
    return broadcast_if_small(df.checkpoint(), max_rows)
