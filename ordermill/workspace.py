"""Where jobs keep their own output: a folder under the cluster's shared checkpoint directory.

Stateful jobs (staging, run logs, stream checkpoints, exported files) write under
``spark.checkpoint.dir``, which a cluster points at shared storage. Each job run takes
a fresh sub-folder so that runs never collide and nothing outside it is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ordermill/{job}-{uuid.uuid4().hex[:12]}"
