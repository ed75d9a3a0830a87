"""The interval operators against brute force on random rows.

Rows are made up for the test: a few keys (one of them holding most points, and nulls),
times spread over two days, and buckets from a minute to 72 minutes, so that intervals lie inside
one, cross a few or span blocks of many.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from cardaudit.operators import intervals as I
from cardaudit.operators.intervals import clock_band_join, earliest_point_within, interval_join, interval_pairs
from cardaudit.operators.joins import possible_matches

BASE = dt.datetime(2023, 3, 1)
KEYS = ["hot", "a", "b", None]


def _data(seed: int):
    rng = random.Random(seed)
    points = [
        (rng.choices(KEYS, weights=[6, 1, 1, 1])[0], BASE + dt.timedelta(seconds=rng.randrange(0, 2 * 86400)))
        for _ in range(300)
    ]
    points += [("a", None)]
    intervals = []
    for i in range(120):
        lo = BASE + dt.timedelta(seconds=rng.randrange(0, 2 * 86400))
        hi = lo + dt.timedelta(seconds=rng.choice([0, 30, 600, 3600, 20000]))
        intervals.append((i, rng.choice(KEYS), lo, hi if rng.random() > 0.05 else None))
    intervals.append((999, "a", None, None))
    return points, intervals


def _frames(spark, points, intervals):
    p = spark.createDataFrame(points, "k string, t timestamp_ntz")
    iv = spark.createDataFrame(intervals, "id int, k string, lo timestamp_ntz, hi timestamp_ntz")
    return p, iv


@pytest.fixture(params=[26, 30, 32])
def bucket(request, monkeypatch):
    monkeypatch.setattr(I, "BUCKET", request.param)
    return request.param


def test_interval_pairs_match_brute_force(spark, bucket):
    points, intervals = _data(4)
    p = spark.createDataFrame(
        [(k, t, n) for n, (k, t) in enumerate(points)], "k string, t timestamp_ntz, n int"
    )
    _, iv = _frames(spark, points, intervals)
    got = sorted((r.id, r.n) for r in interval_pairs(iv, p, ["k"], "lo", "hi", "t").collect())
    want = sorted(
        (i, n)
        for i, k, lo, hi in intervals
        for n, (pk, t) in enumerate(points)
        if pk == k and t is not None and lo is not None and hi is not None and lo <= t <= hi
    )
    assert got == want


def test_interval_and_clock_band_joins(spark):
    def t(h, m):
        return dt.datetime(2023, 3, 1, h, m)

    left = spark.createDataFrame(
        [(1, "a", t(10, 0), t(23, 0), 14, 30), (2, "a", t(10, 0), t(23, 0), 14, 30),
         (3, "b", t(10, 0), t(12, 0), 0, 3), (4, None, t(10, 0), None, 1, 1)],
        "id int, k string, s timestamp_ntz, e timestamp_ntz, h int, m int",
    )
    right = spark.createDataFrame([("a", t(14, 40)), ("b", t(11, 0)), (None, t(10, 30))], "k string, at timestamp_ntz")
    semi = sorted(r.id for r in interval_join(left, right, ["k"], "at", "s", "e", "left_semi").collect())
    anti = sorted(r.id for r in interval_join(left, right, ["k"], "at", "s", "e", "left_anti").collect())
    assert semi == [1, 2, 3] and anti == [4]
    band = sorted(r.id for r in clock_band_join(left, right, ["k"], "at", "h", "m", "s", "e").collect())
    assert band == [1, 2]
    missing = sorted(r.id for r in clock_band_join(left, right, ["k"], "at", "h", "m", "s", "e", how="left_anti").collect())
    assert missing == [3, 4]


def test_positions_with_next_on_a_hot_key(spark):
    from cardaudit.operators.transforms import positions_with_next

    rows = [("hot", i, f"v{i}" if i % 3 else None) for i in range(500)]
    rows += [("cold", i, f"c{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    got = positions_with_next(df, "k", [F.col("n").desc()], "v", "pos", "nxt", partitions=7).collect()
    assert len(got) == len(rows)
    by_key: dict = {}
    for k, n, v in rows:
        by_key.setdefault(k, []).append((n, v))
    want = {}
    for k, items in by_key.items():
        items.sort(key=lambda x: -x[0])
        for i, (n, v) in enumerate(items):
            want[(k, n)] = (i + 1, items[i + 1][1] if i + 1 < len(items) else None)
    assert {(r.k, r.n): (r.pos, r.nxt) for r in got} == want


def _inside(points, intervals, n_groups):
    """Per group of intervals: the numbers of the points inside, once for each interval."""
    inside: dict = {}
    for i, k, lo, hi in intervals:
        if lo is not None and hi is not None:
            found = inside.setdefault(i % n_groups, [])
            found += [n for n, (pk, t) in enumerate(points) if pk == k and t is not None and lo <= t <= hi]
    return inside


def test_answers_match_brute_force(spark, bucket):
    points, intervals = _data(6)
    far = dt.datetime(9999, 12, 31)
    intervals += [(1000, "hot", BASE, far), (1001, "a", BASE - dt.timedelta(days=90_000), BASE + dt.timedelta(days=1))]
    intervals += [(1002, "hot", points[0][1], points[0][1]), (1003, "b", far, BASE)]
    rng = random.Random(7)
    values = [rng.randrange(100) for _ in points]
    p = spark.createDataFrame([(k, t, v) for (k, t), v in zip(points, values)], "k string, t timestamp_ntz, v int")
    iv = _frames(spark, points, intervals)[1].withColumn("g", (F.col("id") % 307).cast("int"))
    inside = _inside(points, intervals[:-1], 307)

    first = earliest_point_within(iv, p, ["k"], "lo", "hi", "t", ["g"]).collect()
    assert {r.g: r.first_at for r in first} == {g: min((points[n][1] for n in ns), default=None) for g, ns in inside.items()}
    least = I.least_within(iv, p, ["k"], "lo", "hi", "t", "v", ["g"], "least").collect()
    assert {r.g: r.least for r in least} == {g: min((values[n] for n in ns), default=None) for g, ns in inside.items()}
    sums = I.sums_within(iv, p.withColumn("one", F.lit(1)), ["k"], "lo", "hi", "t", ["one", "v"], ["g"]).collect()
    assert {r.g: (r.one, r.v) for r in sums} == {g: (len(ns), sum(values[n] for n in ns)) for g, ns in inside.items()}


def test_long_intervals_have_few_pieces(spark):
    rng = random.Random(2)
    ranges = [(rng.randrange(-50, 50), rng.randrange(-60, 400)) for _ in range(200)] + [(389_000, 70_400_000), (0, 0)]
    rows = spark.createDataFrame(ranges, "a long, b long").withColumn("found", I.doubling_blocks(F.col("a"), F.col("b")))
    for a, b, found in rows.collect():
        assert len(found) < 58
        held = [n for level, block in found for n in (range(block << level, block + 1 << level) if b < 1000 else ())]
        assert b >= 1000 or sorted(held) == list(range(a, b + 1))
    ends = spark.createDataFrame([(1, 10, 30, BASE, dt.datetime(9999, 12, 31))], "id int, h int, m int, s timestamp_ntz, e timestamp_ntz")
    assert I.clock_pieces(ends, "h", "m", "s", "e").count() < 60


def test_clock_joins_match_brute_force(spark):
    points, intervals = _data(9)
    points = [(k, t and t + dt.timedelta(days=n % 40)) for n, (k, t) in enumerate(points)]
    rng = random.Random(10)
    rows = [(i, k, lo, hi and hi + dt.timedelta(days=rng.choice((0, 1, 3, 30))), rng.randrange(24), rng.choice((0, 30, None))) for i, k, lo, hi in intervals]
    left = spark.createDataFrame(rows, "id int, k string, s timestamp_ntz, e timestamp_ntz, h int, m int")
    right = spark.createDataFrame([(k, t, n) for n, (k, t) in enumerate(points)], "k string, at timestamp_ntz, n int")
    expected = sorted(
        (i, n) for i, k, s, e, h, m in rows for n, (pk, t) in enumerate(points)
        if None not in (s, e, m, t) and pk == k and s <= t <= e and abs(60 * (t.hour - h) + t.minute - m) <= 10
    )
    pairs = clock_band_join(left, right, ["k"], "at", "h", "m", "s", "e")
    assert expected and sorted((r.id, r.n) for r in pairs.collect()) == expected
    found = I.first_points_near_clock(I.clock_pieces(left, "h", "m", "s", "e"), right, ["k"], "at", ["id"], "first")
    first = {}
    for i, n in expected:
        first[i] = min(points[n][1], first.get(i, points[n][1]))
    assert {r.id: r.first for r in found.where("first is not null").collect()} == first


def test_possible_matches_lose_no_match(spark):
    left = spark.createDataFrame([(i % 50, None if i % 7 == 0 else "x") for i in range(300)], "a int, b string")
    right = left.where("a < 5").union(left.where("b is null").limit(1))
    kept = {tuple(r) for r in possible_matches(left, right, ["a", "b"]).collect()}
    assert kept == {tuple(r) for r in right.collect()}
    assert possible_matches(left, right.limit(0), ["a"]).count() == 0
