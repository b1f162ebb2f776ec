"""Where jobs write the tables they keep: a fresh folder under the cluster's shared checkpoint
directory (``spark.checkpoint.dir``), so written tables survive the loss of any executor."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    On a cluster it must be set. In local mode, when it is unset, a fresh temporary folder is
    used and registered as the checkpoint directory of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the jobs' tables")
    root = tempfile.mkdtemp(prefix="wellmetrics-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's table: ``<shared root>/<name>-<unique id>``; nothing is created."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder, partition by partition.

    Later steps neither recompute them nor depend on the executors that made them, and all see the same
    rows in the same partitions.
    """
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()
