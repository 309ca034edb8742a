"""Shared work folders sit below the session's checkpoint folder."""

from __future__ import annotations

from fleetlens.config import checkpoint_root, work_path


def test_work_paths_are_stable_and_shared(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a = work_path(spark, "export", "/data/one")
    assert a == work_path(spark, "export", "/data/one")
    assert a != work_path(spark, "export", "/data/two")
    assert a != work_path(spark, "outbox", "/data/one")
    assert a.startswith(root + "/fleetlens/export/")
