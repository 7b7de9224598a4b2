"""Where jobs keep the tables, models and streaming checkpoints they write.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so
that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession


@cache
def local_folder(application: str) -> str:
    """A temporary folder for one application that runs without a cluster."""
    return tempfile.mkdtemp(prefix="laborlens-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session without a cluster gets a temporary folder; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.conf.get("spark.master", "")):
        root = local_folder(spark.sparkContext.applicationId)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs "
            "that write tables or checkpoints"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the shared checkpoint folder."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server manages checkpoint storage
        return root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of a job; a new one per run unless run_id is given."""
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/laborlens/{name}/{run}"
