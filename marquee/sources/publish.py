"""Tables published together in a folder, with a manifest of what was written.

Every publication writes its tables as headed CSV to new folders and then adds
them to the manifest in one small write. The newest entry of a table is the
table: a reader sees the old one or the new one, never half of either, and no
file is ever removed. Old folders can be cleared once nobody reads them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import csv as csvio

MANIFEST_SCHEMA = "published bigint, table_name string, rows bigint, location string"


def publish_tables(spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write `tables` to `out_dir` as the new version of each; returns their manifest rows.

    Columns must be simple values. Rows are counted while they are written.
    """
    out_dir = out_dir.rstrip("/")
    batch, entries = uuid.uuid4().hex[:12], []
    for name, df in tables.items():
        seen, location = Observation(), f"{out_dir}/{name}/{batch}"
        csvio.write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), location)
        entries.append((name, seen.get.get("rows", 0), location))
    now = max(time.time_ns(), 1 + _newest(manifest(spark, out_dir)))
    added = spark.createDataFrame([(now, *e) for e in entries], MANIFEST_SCHEMA)
    added.coalesce(1).write.mode("append").parquet(f"{out_dir}/manifest")
    return added.select("table_name", "rows", "location")


def _newest(entries: DataFrame) -> int:
    return entries.agg(F.max("published")).first()[0] or 0


def manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest entry of every table in `out_dir`."""
    path = f"{out_dir.rstrip('/')}/manifest"
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("ignore").parquet(path)
    entry = F.max(F.struct("published", "rows", "location")).alias("entry")
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(path).groupBy("table_name").agg(entry)
            .select("table_name", "entry.*"))


def read_published(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest version of a published table; empty text reads as null."""
    entry = manifest(spark, out_dir).where(F.col("table_name") == name).first()
    if entry is None:
        raise LookupError(f"{name} was never published in {out_dir}")
    return csvio.read_csv(spark, entry["location"], schema)
