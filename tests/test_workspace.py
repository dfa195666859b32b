"""Run folders come from the session's checkpoint setting and are never reused."""

from __future__ import annotations

from curbside.workspace import checkpoint_root, new_run_dir


def test_run_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/")) and "/curbside/job/" in a
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured
