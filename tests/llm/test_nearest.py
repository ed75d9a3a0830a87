"""Nearest vectors against a full product matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardaudit.llm import nearest


def _expected(rows, queries, k):
    greatest = {}
    for key, vector in rows:
        if vector and key is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            greatest[key] = max(greatest.get(key, vector), vector)
    found = []
    for query in queries & greatest.keys():
        mine = greatest[query]
        scores = [(-float((np.float64(v) * np.float64(mine)).sum()), key) for key, v in greatest.items() if key != query and len(v) == len(mine)]
        found += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("kind, dims", [("float", 8), ("double", 3), ("float", 1500)])
def test_neighbours_are_exact(spark, monkeypatch, kind, dims):
    monkeypatch.setattr(nearest, "CELL_PAIRS", 500)
    rng = np.random.default_rng(5)
    made = rng.normal(size=(220, dims)) * rng.choice([1e-3, 1, 40], size=(220, 1))
    made[60:120] = made[60] + rng.normal(size=(60, dims)) * 1e-4
    made[120:150] = made[60]
    rows = [(n, np.float32(v).tolist()) for n, v in enumerate(made)]
    odd = [None, [], [0.0] * dims, [1.0] * (dims - 1) + [None], [1.0] * (dims - 1) + [math.inf], [math.nan] * dims]
    rows += [(300 + 20 * n, v) for n, v in enumerate(odd)] + [(500, [1.0, 2.0]), (501, [2.0, 1.0]), (None, rows[0][1])]
    rows += [(0, rows[1][1]), (20, rows[20][1]), (7, None)]
    table = spark.createDataFrame([(*row, 1) for row in rows], f"vec_id long, embedding array<{kind}>, rank int")
    found = nearest.nearest_vectors(table.repartition(4), table.where("vec_id % 20 = 0"), k=12).collect()
    expected = _expected(rows, set(range(0, 600, 20)), 12)
    assert sorted(tuple(row)[:3] for row in found) == [row[:3] for row in expected]
    assert np.allclose([row.score for row in sorted(found)], [row[3] for row in expected], rtol=1e-12)


def test_empty_tables_and_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [2.0])], "vec_id long, embedding array<float>")
    none = table.limit(0)
    assert nearest.nearest_vectors(none, none).count() == 0
    assert nearest.nearest_vectors(table, none).count() == 0
    assert [tuple(r) for r in nearest.nearest_vectors(table, table.limit(1)).collect()] == [(0, 1, 20, 2.0)]
