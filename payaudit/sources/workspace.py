"""Where jobs keep the tables they write: below the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set on the SparkContext).

    A cluster must name one. A local-mode session without one gets a fresh scratch folder, which is
    also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        found = tempfile.mkdtemp(prefix="payaudit-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


def new_table_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, so reruns never mix with earlier output."""
    return f"{shared_dir(spark)}/payaudit-{label}-{uuid.uuid4().hex}"
