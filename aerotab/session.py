"""Where jobs keep intermediate and output tables.

Jobs that must cut lineage or persist a table write under the session's
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at shared
storage.  The folder is read from the session, never invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (SparkContext.setCheckpointDir) to a shared folder"
        )
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for one job run."""
    return os.path.join(checkpoint_root(spark), "aerotab", f"{name}-{uuid.uuid4().hex[:12]}")
