"""Reconcile SMS export files against CRM continuously as they land.

Messages stream in file by file; CRM is an append-only table read afresh per batch, since a
message may be sent days after its CRM row. Rows that CRM gains can only match more messages,
so a matched message stays matched and the state is small:

* the distinct phone keys of each batch's messages (for "due row without a message"), and
* the messages still without a due CRM row (for "message without a due row").

Each batch adds its messages to both, re-checks the unmatched messages against the current
CRM and publishes the discrepancy table as a new version below ``report_path`` (read it with
:func:`cardaudit.streaming.state.read_latest`). A batch costs the due CRM rows, the unmatched
messages and its own messages, not the whole message history. Every state write is keyed by
batch id, so a replayed batch supersedes its own earlier attempt. Once every file is read the
table equals the batch SMS control's.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cardaudit import schemas
from cardaudit.config import SmsConfig
from cardaudit.operators.joins import anti_join, combine_exceptions
from cardaudit.plans import sms as S
from cardaudit.sources import tables
from cardaudit.streaming import state

DEFAULT = SmsConfig()

_PHONES = T.StructType([T.StructField("phone", T.StringType(), True)])


def process_batch(
    spark: SparkSession,
    batch,
    batch_id: int,
    crm_root: str,
    state_root: str,
    report_path: str,
    cfg: SmsConfig = DEFAULT,
) -> None:
    """Add one batch of message files to the state and republish the discrepancy table."""
    phones_root, unmatched_root = f"{state_root}/phones", f"{state_root}/unmatched"
    prepared = S.prepare_sms(batch, cfg)
    due = S.sms_due(S.prepare_crm(tables.crm_events(spark, crm_root)), cfg)

    state.write_batch(prepared.select("phone").distinct(), phones_root, batch_id)
    phones = state.read_batches(spark, phones_root, _PHONES, before=batch_id + 1)

    waiting = state.read_latest(spark, unmatched_root, prepared.schema, before=batch_id)
    unmatched = anti_join(waiting.unionByName(prepared), due, ["phone"])
    unmatched_path = state.write_batch(unmatched, unmatched_root, batch_id)
    unmatched = spark.read.schema(prepared.schema).parquet(unmatched_path)

    not_sent = S.sms_not_sent(phones, due, cfg)
    not_in_crm = S.discrepancy_shape(unmatched, cfg.reason_not_in_crm)
    state.write_batch(combine_exceptions(not_sent, not_in_crm), report_path, batch_id)


def start(
    spark: SparkSession,
    landing: str,
    crm_root: str,
    state_root: str,
    report_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    cfg: SmsConfig = DEFAULT,
):
    """Start the stream over Parquet SMS export files landing in ``landing``.

    Without ``files_per_batch`` the files already there are taken in a few batches, however many they are.
    """
    source = (
        spark.readStream.schema(schemas.SMS_LOG)
        .option("maxFilesPerTrigger", files_per_batch or state.files_per_batch(spark, landing))
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(
            spark, df, batch_id, crm_root, state_root, report_path, cfg
        )
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
