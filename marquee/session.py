"""Session helpers: the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    It is the cluster's `spark.checkpoint.dir`; a folder set with
    `SparkContext.setCheckpointDir` is used when that setting is absent.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # Local mode runs on one machine, so a private temporary folder is shared
        # by every task; a cluster must name its folder instead.
        root = tempfile.mkdtemp(prefix="marquee-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the work root, unique to this call."""
    return work_path(spark, "marquee", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new work folder and read it back, so that what made it runs once."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
