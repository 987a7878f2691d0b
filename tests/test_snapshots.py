"""Reading the newest of many snapshots."""

import os

from tootlens.sinks import writers as W


def test_latest_snapshot_looks_only_at_the_newest_batches(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "view")
    for batch_id in range(12):
        W.write_snapshot(spark.range(batch_id, batch_id + 1), root, batch_id)
    # A batch that was being written when its job stopped has no completed attempt.
    os.makedirs(os.path.join(W.snapshot_path(root, 12), "attempt=1"))
    seen = []
    look = W.snapshot_file
    monkeypatch.setattr(W, "snapshot_file", lambda s, r, i: seen.append(i) or look(s, r, i))
    assert [r["id"] for r in W.latest_snapshot(spark, root, "id long").collect()] == [11]
    assert seen == []  # the pointer names it
    os.remove(os.path.join(root, W.POINTER))
    assert [r["id"] for r in W.latest_snapshot(spark, root, "id long").collect()] == [11]
    assert seen == [12, 11]


def test_no_snapshot_gives_no_rows(spark, scratch):
    assert W.latest_snapshot(spark, os.path.join(scratch, "none"), "id long").count() == 0
