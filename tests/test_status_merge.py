"""The status stream's state after any sequence of batches equals the batch report over all rows.

Card numbers and comments are made up for the test.
"""

from __future__ import annotations

import random

from cardaudit import schemas
from cardaudit.plans.statuses import current_card_status
from cardaudit.streaming import status_merge


def _rows(rng, n):
    out = []
    for i in range(n):
        warm = rng.random() < 0.5
        changed = f"{rng.randrange(1, 29):02}.03.2023 10:{rng.randrange(60):02}:00"
        status = rng.choice(("2 (WARM CARD)" if warm else "0 (VALID CARD)", "50 (AUTO LOCKED CARD)"))
        pan = rng.choice(("4000000000000001", "4000000000000002", f"40000000000000{rng.randrange(10, 30)}", None))
        comment = f"block {rng.randrange(10**10, 10**11)}" if warm else None
        out.append((f"week{i % 7}.csv", i, "service", pan, changed, "0 (VALID CARD)", status, comment))
    return out


def test_batches_late_repeated_and_replayed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(status_merge, "MERGED", 3)
    rng = random.Random(11)
    rows = _rows(rng, 400)
    rng.shuffle(rows)
    root, parts = str(tmp_path), [rows[i::10] for i in range(10)]
    parts[4] = parts[4] + parts[1][:20]
    assert status_merge.read_current(spark, root).count() == 0
    for n in [*range(6), 5, 6, 7, 8, 9]:
        batch = spark.createDataFrame(parts[n], schemas.CARD_STATUS_LOG)
        status_merge.merge_batch(spark, batch, n, root)
    assert len(status_merge._states_before(spark, root, 10)) == 2
    everything = current_card_status(spark.createDataFrame(rows, schemas.CARD_STATUS_LOG))
    current = status_merge.read_current(spark, root)
    assert current.columns == everything.columns
    assert sorted(map(str, current.collect())) == sorted(map(str, everything.collect()))
