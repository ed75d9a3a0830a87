"""Plan checks that guard the scale properties of every job.

No job runs Python on executors (only the workbook and delimited readers do), no job joins
without keys except against a one-row total, and every window is partitioned.
"""

from __future__ import annotations

import inspect
import re

import pytest

from cardaudit import jobs

WITH_OUTPUT = {"call_control", "sms_control", "status_control", "controls_from_exports", "card_history_archive"}
ONE_ROW_TOTALS = {"approx_phone_heavy_hitters", "sms_count_check"}
NAMES = sorted(
    n for n, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n not in WITH_OUTPUT
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas", plan)
    if name not in ONE_ROW_TOTALS:
        assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", plan)
    assert not re.search(r"Window \[.*\], \[\], \[", plan), "unpartitioned window"
