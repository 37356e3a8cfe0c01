"""The shared work folder for written tables, staged files and checkpoints.

Jobs write intermediate and result tables under the folder the cluster names in
``spark.checkpoint.dir``, which must be on storage every executor can reach.  Only a local
session, whose executors share the disk of this machine, may go without: it gets a new
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session on a cluster must name one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not is_local(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tablestats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return (root if spark.conf.get("spark.checkpoint.dir", None) else sc.getCheckpointDir()).rstrip("/")


def is_local(master: str) -> bool:
    """Whether a master URL stands for threads of this process."""
    return master == "local" or master.startswith("local[")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of the job ``name`` (not created yet)."""
    return f"{checkpoint_root(spark)}/tablestats/{name}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
