"""Where jobs keep tables they store between runs.

Stateful jobs (landing, upserts, versioned history, streaming checkpoints)
write into the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh folder of its
own, so single-machine runs and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapreg-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's stored tables under the checkpoint root.

    ``fresh`` gives a new folder for a run whose state must start empty.
    """
    base = f"{checkpoint_root(spark)}/snapreg/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
