"""Where jobs put the tables they write when the caller names no folder.

Jobs that must write (quarantine tables, snapshots, streaming checkpoints)
take explicit paths.  The query functions in ``plans.queries`` need a
folder of their own; they take it under the shared folder that the session
names in ``spark.checkpoint.dir``, which a cluster points at shared
storage.  A fresh sub-folder is used for every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder that every executor can reach")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/workforce_reports/{name}-{uuid.uuid4().hex}"

