"""Where the library materializes intermediate and demonstration output.

Reliable checkpoints and scratch tables go to the shared folder the session
names in ``spark.checkpoint.dir``, so they survive the loss of an executor.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderpay-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "reliable checkpoints and scratch tables are written there"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/orderpay/{name}-{uuid.uuid4().hex}"
