"""Results do not depend on the session time zone: all times are wall-clock values."""

from __future__ import annotations

import pytest

from cardaudit import jobs
from tests.compare import rows_of

QUERIES = [
    "missing_first_calls",
    "missing_callbacks",
    "first_call_latency",
    "prepare_sms",
    "current_card_status",
    "operator_sla_summary",
    "late_call_arrivals",
    "time_format_violations",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_zone(spark, sf0001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = rows_of(tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
