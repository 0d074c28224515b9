"""Spark session defaults and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins and
coalesces small partitions at run time, splits skewed join partitions (one
funder can hold a tenth of all ads), and timestamps stay wall-clock.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "adtally", **conf: str) -> SparkSession:
    """A session with this library's defaults; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder that checkpoints and intermediate tables go to.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context). A job that needs one fails clearly when
    neither is set, rather than writing to a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run's output."""
    return f"{work_root(spark)}/adtally/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` checkpointed to the cluster's checkpoint folder, computed only once.

    The frame is cached while the checkpoint is written (an eager checkpoint
    of an uncached frame computes it twice), then released. The checkpoint
    files cut lineage and sit in the shared folder, so a lost executor does
    not recompute the frame's inputs.
    """
    work_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
