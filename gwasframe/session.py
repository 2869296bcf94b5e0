"""Helpers that read the caller's session settings; none changes them silently."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder used to cut lineage.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is.  Only a local-mode session without that setting gets a fresh
    folder of its own, because a machine-local folder is not shared by the
    executors of a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="gwasframe-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_shared_folder(spark: SparkSession) -> str:
    """The path of a fresh folder that all executors can reach."""
    return f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4()}"
