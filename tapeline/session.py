"""Where jobs keep the tables, checkpoints and stream state they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``: a
shared file system every executor and the driver can reach, so work survives
a lost executor.  Each run takes a fresh sub-folder and never deletes
anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none: a job must not fall
    back to a machine-local temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder for job output")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/tapeline/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder under the shared work root and read it back.

    What follows then reads files that outlive any executor, and rows that are used twice are computed once.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join path parts with ``/``; works for local paths and URIs alike."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
