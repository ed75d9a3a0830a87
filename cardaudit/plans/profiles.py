"""Cross-table profiles that expose busy keys before any matching runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardaudit.functions import phone_key
from cardaudit.operators.transforms import drop_trailer, union_exports


def phone_activity(
    block_ops: DataFrame,
    call_log: DataFrame,
    sms_log: DataFrame,
    crm_events: DataFrame,
    key_len: int = 10,
) -> DataFrame:
    """Rows per phone key in each export (blocks, calls, messages, CRM), 0 when absent.

    Call files lose their totals lines; routed numbers are kept. Null phones are ignored.
    One union feeds one aggregation, which combines on the map side, so a number holding a
    large share of the calls is counted in every task before anything is shuffled.
    """

    def keyed(df: DataFrame, col: str, source: str) -> DataFrame:
        return df.select(phone_key(col, key_len).alias("phone_key"), F.lit(source).alias("src"))

    rows = union_exports([
        keyed(block_ops, "main_phone", "blocks"),
        keyed(drop_trailer(call_log), "phone", "calls"),
        keyed(sms_log, "phone", "sms"),
        keyed(crm_events, "phone", "crm"),
    ]).where(F.col("phone_key").isNotNull())
    return rows.groupBy("phone_key").agg(
        F.count_if(F.col("src") == "blocks").alias("n_blocks"),
        F.count_if(F.col("src") == "calls").alias("n_calls"),
        F.count_if(F.col("src") == "sms").alias("n_sms"),
        F.count_if(F.col("src") == "crm").alias("n_crm"),
    )
