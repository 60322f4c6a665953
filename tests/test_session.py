"""Scratch locations come from the session's shared checkpoint folder."""

from __future__ import annotations

from postmood.session import checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and root == configured.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    # The scheme stays, so every process resolves the path on the same file system.
    assert a.startswith(f"{root}/") and b.startswith(f"{root}/")
