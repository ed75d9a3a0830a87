"""Batch-keyed state folders: a replayed batch supersedes its earlier attempt."""

from __future__ import annotations

from cardaudit.streaming import state


def test_replayed_batch_supersedes_and_later_batches_stay_hidden(spark, tmp_path):
    root = str(tmp_path / "state")
    schema = "n int"
    state.write_batch(spark.createDataFrame([(1,)], schema), root, 0)
    state.write_batch(spark.createDataFrame([(2,), (3,)], schema), root, 1)
    # Batch 1 runs again after a failure and writes a new attempt.
    state.write_batch(spark.createDataFrame([(4,)], schema), root, 1)
    struct = spark.createDataFrame([], schema).schema
    assert sorted(r.n for r in state.read_batches(spark, root, struct).collect()) == [1, 4]
    assert [r.n for r in state.read_batches(spark, root, struct, before=1).collect()] == [1]
    assert [r.n for r in state.read_latest(spark, root, struct).collect()] == [4]
    assert state.read_latest(spark, str(tmp_path / "none"), struct).count() == 0


def test_a_long_backlog_needs_no_more_batches(spark, tmp_path):
    for files, size in ((3, 8), (51, 8), (400, 50)):
        folder = tmp_path / str(files)
        folder.mkdir()
        for n in range(files):
            (folder / f"{n}.parquet").touch()
        assert state.files_per_batch(spark, str(folder)) == size
