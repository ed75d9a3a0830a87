"""Keep the missing-first-call report current as weekly call files and new blocks arrive.

Calls stream in file by file; each file loses its own totals line inside the batch that reads
it (a file is never split across batches). Blocks are a growing table read afresh per batch.
Coverage only grows, so the job keeps two increments per batch, both keyed by batch id:

* the batch's prepared calls, and
* the operation ids newly covered, found by checking every candidate block against the new
  calls, plus candidates not seen before against the calls so far on their own keys (skipped
  when no new candidate arrived, so a batch costs the candidates plus its own calls).

The published report is the current candidates minus every covered operation id, written as
a new version per batch below ``report_path`` (read it with
:func:`cardaudit.streaming.state.read_latest`). A call that arrives in a later file than its
week simply covers its block in that later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardaudit import schemas
from cardaudit.config import CallConfig
from cardaudit.functions import add_minutes
from cardaudit.operators.joins import anti_join, semi_join
from cardaudit.plans import calls as C
from cardaudit.sources import tables
from cardaudit.streaming import state

DEFAULT = CallConfig()

_KEYS = ["op_id", "phone", "operator", "blocked_at", "call_deadline"]
_OPS = T.StructType([T.StructField("op_id", T.StringType(), True)])


def _candidate_keys(blocks: DataFrame, cfg: CallConfig) -> DataFrame:
    return (
        blocks.where(F.col("fraud_status") == F.lit(cfg.first_call_status))
        .where(F.col("first_handled_at").isNotNull())
        .select(*_KEYS[:4], add_minutes("first_handled_at", cfg.grace_minutes).alias("call_deadline"))
        .distinct()
    )


def _covered_ops(candidates: DataFrame, calls: DataFrame, cfg: CallConfig) -> DataFrame:
    first = C.first_calls_per_operation(candidates, calls, cfg)
    return first.where(F.col("first_call_at").isNotNull()).select("op_id")


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    blocks_root: str,
    state_root: str,
    report_path: str,
    cfg: CallConfig = DEFAULT,
) -> None:
    """Add one batch of call files and republish the report."""
    calls_root, keys_root, covered_root = (f"{state_root}/{n}" for n in ("calls", "keys", "covered"))
    prepared = C.prepare_calls(batch, cfg)
    written = state.write_batch(prepared, calls_root, batch_id)
    new_calls = spark.read.schema(prepared.schema).parquet(written)

    blocks = C.prepare_blocks(tables.block_ops(spark, blocks_root), cfg)
    candidates = _candidate_keys(blocks, cfg)
    seen = state.read_batches(spark, keys_root, candidates.schema, before=batch_id)
    fresh = anti_join(candidates, seen, _KEYS)
    fresh_path = state.write_batch(fresh, keys_root, batch_id)
    fresh = spark.read.schema(candidates.schema).parquet(fresh_path)
    newly = _covered_ops(candidates, new_calls, cfg)
    if not fresh.isEmpty():
        # Only new candidates need the whole call history, and only for their own keys.
        history = state.read_batches(spark, calls_root, new_calls.schema, before=batch_id + 1)
        history = semi_join(history, fresh, ["phone", "operator"])
        newly = newly.unionByName(_covered_ops(fresh, history, cfg))
    state.write_batch(newly.distinct(), covered_root, batch_id)

    covered_all = state.read_batches(spark, covered_root, _OPS, before=batch_id + 1)
    report = anti_join(C.first_call_candidates(blocks, cfg), covered_all, ["op_id"])
    state.write_batch(report, report_path, batch_id)


def start(
    spark: SparkSession,
    landing: str,
    blocks_root: str,
    state_root: str,
    report_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    cfg: CallConfig = DEFAULT,
):
    """Start the stream over Parquet call-report files landing in ``landing``.

    Without ``files_per_batch`` the files already there are taken in a few batches, however many they are.
    """
    source = (
        spark.readStream.schema(schemas.CALL_LOG)
        .option("maxFilesPerTrigger", files_per_batch or state.files_per_batch(spark, landing))
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(
            spark, df, batch_id, blocks_root, state_root, report_path, cfg
        )
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
