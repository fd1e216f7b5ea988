"""Where jobs keep the tables they materialise between steps.

Incremental jobs (one snapshot per day, per season...) write every step to a
table so that the next step reads a short lineage.  Those tables live under
the folder the cluster names in ``spark.checkpoint.dir`` -- a shared,
fault-tolerant location -- never on a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, without a trailing slash.

    On a cluster it must be configured.  A single-machine (``local``) session
    without one gets a fresh folder of its own, which is then registered as
    the checkpoint folder, since there the local disk is all the storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cumulus-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so incremental jobs can store their steps"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, unique across runs."""
    return f"{checkpoint_root(spark)}/cumulus/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
