"""Stored tables on a shared file system.

Tables are written as Parquet under a fresh folder per run; a path that a query
is still reading is never overwritten, so a failed or repeated run leaves the
previous output intact. The folder comes from the caller or, when none is
given, from the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster names shared storage that survives the loss of executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    On a cluster it must be configured, since executors write there and a
    folder on one machine is not shared. Only a local-mode session without
    one gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to shared storage, or pass an output folder")
        root = tempfile.mkdtemp(prefix="courtline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A folder no earlier run has used, under ``base`` or the checkpoint directory."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must be new) and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
