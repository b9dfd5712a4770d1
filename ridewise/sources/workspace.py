"""Shared scratch space for jobs that write tables or cut long lineages.

Everything lives under the cluster's reliable checkpoint folder
(`spark.checkpoint.dir`), which every executor can reach, so a lost executor
never takes a needed intermediate with it. The library never picks a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none.

    Taken from `spark.checkpoint.dir`, or from the folder set on the
    SparkContext. DataFrame checkpoints go to the same place.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ridewise/{name}-{uuid.uuid4().hex[:12]}"
