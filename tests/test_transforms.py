"""Generic row and column operators on small made-up frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardaudit.config import StatusRule
from cardaudit.operators.joins import pad_missing, unmatched_both_ways
from cardaudit.operators.transforms import (
    drop_columns,
    drop_trailer,
    fill_from_previous,
    insert_column,
    latest_per_key,
    rule_violations,
    select_positions,
    sort_history,
)


@pytest.fixture()
def frame(spark):
    return spark.createDataFrame(
        [("A", 1, "x"), ("A", 2, None), ("B", 1, "y"), (None, 5, "z")], "k string, n int, v string"
    )


def test_column_operators(frame):
    assert select_positions(frame, keep=[2, 0]).columns == ["v", "k"]
    assert select_positions(frame, drop=[1]).columns == ["k", "v"]
    assert insert_column(frame, 1, "m", F.lit(0)).columns == ["k", "m", "n", "v"]
    with pytest.raises(ValueError):
        drop_columns(frame, ["k", "missing"])
    assert drop_columns(frame, ["n"]).columns == ["k", "v"]


def test_history_operators(frame):
    ordered = [tuple(r) for r in sort_history(frame, ["k"], "n", []).collect()]
    assert ordered == [("B", 1, "y"), ("A", 2, None), ("A", 1, "x"), (None, 5, "z")]
    latest = {r.k: r.n for r in latest_per_key(frame, ["k"], "n", []).collect()}
    assert latest == {"A": 2, "B": 1}
    filled = {(r.k, r.n): r.v for r in fill_from_previous(frame, ["k"], "n", [], "v").collect()}
    assert filled[("A", 2)] == "x" and filled[("A", 1)] == "x"


def test_drop_trailer_per_file(spark):
    df = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 1), ("f2", 7)], "source_file string, row_no int")
    assert sorted(tuple(r) for r in drop_trailer(df).collect()) == [("f1", 1), ("f2", 1)]


def test_rule_violations_null_breaks_and_unlisted_passes(spark):
    df = spark.createDataFrame(
        [("s1", "ok", "y"), ("s1", None, "y"), ("s1", "ok", "n"), ("s2", "bad", None)],
        "status string, state string, flag string",
    )
    rules = (StatusRule("s1", "ok", "y"),)
    got = {(r.state, r.flag) for r in rule_violations(df, "status", rules, "state", "flag").collect()}
    assert got == {(None, "y"), ("ok", "n")}
    assert rule_violations(df, "status", (), "state", "flag").count() == 0


def test_unmatched_both_ways_pads_the_other_side(spark):
    left = spark.createDataFrame([("1", "a"), (None, "b"), ("3", "c")], "phone string, l string")
    right = spark.createDataFrame([("1", dt.date(2023, 1, 1)), (None, None), ("4", None)], "phone string, r date")
    lo, ro = unmatched_both_ways(left, right, ["phone"])
    assert [(r.phone, r.l, r.r) for r in lo.collect()] == [("3", "c", None)]
    assert [(r.phone, r.r, r.l) for r in ro.collect()] == [("4", None, None)]
    assert dict(pad_missing(left, right).dtypes)["r"] == "date"
