"""Where jobs keep their written tables and streaming progress.

Jobs write under the folder the session names in ``spark.checkpoint.dir``; on a cluster
that is a shared file system, so written tables and checkpoints survive the loss of any
executor.  A session without that setting gets a fresh local folder only when it runs
in local mode (tests, notebooks); on a cluster the missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a fresh local folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="curbside-")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "curbside", job, uuid.uuid4().hex)
