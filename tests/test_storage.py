"""Scratch paths live under the session's checkpoint folder and never repeat."""

from __future__ import annotations

from orderpay.storage import checkpoint_root, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = scratch_path(spark, "report"), scratch_path(spark, "report")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/orderpay/report-")
