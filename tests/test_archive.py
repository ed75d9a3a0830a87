"""The card history archive: positions over all files, lookups of one card and reruns.

Card numbers are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardaudit.plans import archive


def _log(spark, n):
    pan = F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 3 == 0, "4111").otherwise((4000 + F.col("id") % 200).cast("string"))
    day = F.format_string("%02d.03.2023 10:00:00", F.col("id") % 40)
    return spark.range(n).select(
        F.lit("a.csv").alias("source_file"), F.col("id").alias("row_no"), F.lit("s").alias("service"), pan.alias("pan"),
        day.alias("changed_at"), F.lit("0").alias("old_status"), F.lit("2").alias("new_status"), F.lit(None).cast("string").alias("comment"),
    )


def test_positions_and_lookups(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        archive.read_archive(spark, root)
    archive.save_archive(spark, _log(spark, 10), root)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archive.save_archive(spark, _log(spark, 3000), root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = sorted(archive.read_archive(spark, root).collect())
    assert [row.position for row in rows] == list(range(1, 3001))
    order = [(row.pan is None, [-ord(c) for c in row.pan or ""], row.changed_at is None, row.changed_at and -row.changed_at.day, row.row_no) for row in rows]
    assert order == sorted(order, key=lambda k: (k[0], k[1], k[2], k[3] or 0, k[4]))
    for pan in ("4111", "4007", "4001", "none"):
        found = archive.card_history(spark, root, pan)
        assert sorted(found.collect()) == [row for row in rows if row.pan == pan]
    history = len(archive.read_archive(spark, root).inputFiles())
    assert len(archive.card_history(spark, root, "4007").inputFiles()) < history / 2
