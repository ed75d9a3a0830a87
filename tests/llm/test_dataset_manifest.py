"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cardaudit.llm import dataset_manifest

COLUMNS = ["doc_id", "source", "text"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root, and for each node the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            first = place - place % 16
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        nodes = [_digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0], _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [_tree([_leaf(row) for row in own]) for own in groups.values()]
    root, above = _tree([subroot for subroot, _ in trees])
    out = []
    for own, (subroot, paths), top in zip(groups.values(), trees, above):
        for row, path in zip(own, paths):
            siblings = "".join(before + after for before, after in path + top)
            out.append((row[0], _leaf(row), subroot, root, _digest(siblings)))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 2, "": 16, "é": 17, "z": 300}, {"a": 4, "big": 4400}])
def test_roots_and_proofs(spark, sizes):
    rows = [(n * 7 + i, name, None if n % 11 == 3 else f"Text {n} ü") for i, (name, size) in enumerate(sizes.items()) for n in range(size)]
    rows += [row for row in rows[:2]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("group", F.lit(1))
    altered = F.when(F.col("doc_id") % 5 == 0, dataset_manifest.row_digest(["doc_id", "source", F.lower("text")]))
    found = dataset_manifest.manifest(docs.repartition(5), COLUMNS, altered).collect()
    assert sorted([tuple(row[:5]) for row in found], key=str) == _expected(rows)
    texts = {(row[0], _leaf(row)): row[2] for row in rows}
    for row in found:
        assert row.verified == (row.doc_id % 5 != 0 or texts[row.doc_id, row.leaf] is None) == (row.folded_root == row.root)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert dataset_manifest.manifest(docs, COLUMNS).count() == 0
