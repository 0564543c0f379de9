"""Session helpers: the shared working folder of the cluster.

Jobs that write intermediate or published tables without an explicit path
place them under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor can reach), never in a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    folder = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; pass explicit output paths or configure it")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
