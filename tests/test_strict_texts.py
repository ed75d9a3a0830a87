"""Text that is nearly right: trailing line breaks, and bad times that a scan could skip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardaudit import jobs
from cardaudit.functions import is_bad_timestamp_text, promised_time
from cardaudit.sources import tables


def test_a_trailing_line_break_is_not_part_of_a_time(spark):
    rows = [("Перезвонить в 9:05\n", "01.02.2023 10:00:00\n"), ("Перезвонить в 9:05", "2023-02-01 10:00:00")]
    df = spark.createDataFrame(rows, "comment string, time string")
    hour, _ = promised_time("comment")
    assert [tuple(r) for r in df.select(hour, is_bad_timestamp_text("time")).collect()] == [(None, True), (9, False)]


@pytest.mark.parametrize(
    "job",
    ["sms_due", "sms_not_sent", "sms_not_in_crm", "sms_discrepancies", "sms_count_check", "sms_card_mismatch",
     "status_crm_pairs", "status_mismatches", "status_log_only", "crm_only"],
)
def test_a_bad_time_in_a_file_that_filters_exclude_still_stops_the_job(spark, sf0001, tmp_path, job):
    for name in ("sms_log", "card_status_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    crm = tables.crm_events(spark, sf0001)
    bad = crm.limit(1).withColumns({
        "auth_time": F.lit("yesterday"), "card_state": F.lit("Активна"), "utrnno": F.lit(None).cast("long"),
    })
    crm.write.parquet(f"{tmp_path}/crm_events.parquet")
    bad.write.mode("append").parquet(f"{tmp_path}/crm_events.parquet")
    with pytest.raises(Exception, match="unparseable auth_time"):
        getattr(jobs, job)(spark, str(tmp_path)).collect()
