"""Keep the current status per card up to date as status change files land.

Files may arrive in any order and late. A card's current status depends only on its two
newest rows (the newest row, and the row it inherits a transaction id from). Each micro-batch saves
the two newest rows per card among its own, so it costs what its files hold and not what the cards
add up to. After every eighth batch its last eight states are merged into one, after every
64th the last eight of those, and so on: a row is written again once for each factor of eight.
:func:`read_current` merges the few states that cover all batches.

Progress is the stream's checkpoint. States are keyed by batch id, so a batch replayed after a
failure replaces its own state instead of adding its rows twice, and a merge that did not finish is
left out. Rows are also de-duplicated on (source_file, row_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardaudit import schemas
from cardaudit.config import StatusConfig
from cardaudit.operators.transforms import newest_first
from cardaudit.plans.statuses import CURRENT_COLUMNS, TIE_BREAK, status_history
from cardaudit.streaming import state

DEFAULT = StatusConfig()
MERGED = 8


def _top_two(history: DataFrame) -> DataFrame:
    w = newest_first(["pan"], "changed_at", TIE_BREAK)
    return (
        history.dropDuplicates(["source_file", "row_no"])
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= 2)
        .drop("__rn")
    )


def current_from_state(top_two: DataFrame) -> DataFrame:
    """Current status per card from its two newest rows, with the one-step id fill."""
    w = newest_first(["pan"], "changed_at", TIE_BREAK)
    return (
        top_two.withColumn("__rn", F.row_number().over(w))
        .withColumn("__prev", F.lead("utrnno").over(w))
        .where(F.col("__rn") == 1)
        .withColumn("utrnno", F.coalesce(F.col("utrnno"), F.col("__prev")))
        .select(*CURRENT_COLUMNS)
    )


def _states_before(spark: SparkSession, state_root: str, end: int, level: int | None = None) -> list[str]:
    """Folders of the fewest finished states that hold the batches below ``end``.

    With ``level``, only those of the last ``MERGED ** level`` batches, from the levels below.
    """
    first = 0 if level is None else end - MERGED**level
    levels, found = [], []
    while level is None or len(levels) < level:
        folders = state.batch_folders(spark, f"{state_root}/{len(levels)}")
        if not folders:
            break
        levels.append(folders)
    while end > first:
        held = [n for n, folders in enumerate(levels) if end % MERGED**n == 0 and end - 1 in folders]
        if held:
            found.append(levels[held[-1]][end - 1])
        end -= MERGED ** held[-1] if held else 1
    return found


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = status_history(spark.createDataFrame([], schemas.CARD_STATUS_LOG)).schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, cfg: StatusConfig = DEFAULT
) -> None:
    """Save one batch of status rows, and merge earlier states when their turn has come."""
    state.write_batch(_top_two(status_history(batch, cfg)), f"{state_root}/0", batch_id)
    level = 1
    while (batch_id + 1) % MERGED**level == 0:
        parts = _read(spark, _states_before(spark, state_root, batch_id + 1, level))
        state.write_batch(_top_two(parts), f"{state_root}/{level}", batch_id)
        level += 1


def start(
    spark: SparkSession,
    landing: str,
    state_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    cfg: StatusConfig = DEFAULT,
):
    """Start the merge stream over Parquet status files landing in ``landing``.

    Returns the running query. With ``available_now`` it processes every file present at
    start, in batches of ``files_per_batch`` files, and stops. Without that number it takes a few
    batches, however many files there are.
    """
    source = (
        spark.readStream.schema(schemas.CARD_STATUS_LOG)
        .option("maxFilesPerTrigger", files_per_batch or state.files_per_batch(spark, landing))
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(spark, df, batch_id, state_root, cfg)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, state_root: str) -> DataFrame:
    """The current status of every card after all finished batches."""
    end = max(state.batch_folders(spark, f"{state_root}/0"), default=-1) + 1
    return current_from_state(_top_two(_read(spark, _states_before(spark, state_root, end))))
