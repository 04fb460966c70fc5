"""Where jobs put the tables, checkpoints and sink folders they create.

Everything a job writes goes below the shared folder named by ``spark.checkpoint.dir``: on a
cluster that folder is on storage every executor can reach, so written tables and streaming
checkpoints survive the loss of any executor.  Each run takes a fresh sub-folder, so two runs
never share state by accident.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    On a cluster the session must name one (there is no safe default: a machine-local folder
    is not visible to other executors).  In local mode, where every executor is this process,
    an unset folder is replaced by a new temporary one for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or checkpoints need a "
            "shared folder that all executors can reach"
        )
    return root.rstrip("/")


def ensure_lineage_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/lineage")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/rillet/{name}-{uuid.uuid4().hex[:12]}"
