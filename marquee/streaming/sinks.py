"""Streams of input tables, and where their rows are kept.

Rows that need no other rows go through Spark's own file sink, which commits
every micro-batch once and shows readers only committed files. Results that a
stream cannot work out row by row are made batch by batch and appended by
`append_once`. Nothing stored is ever replaced; current values are one
aggregation over the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """One input table of `base_dir` read as a stream with its declared schema.

    The table may be one file or a folder of part files; the pattern in its
    name lets one source read either, which a plain path to a file does not.
    A micro-batch takes files up to `batch_bytes`, so many small files need few batches.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]"))


def keep_rows(rows: DataFrame, path: str) -> None:
    """Append a stream's rows to the table at `path`, up to what is available now."""
    (rows.writeStream.format("parquet").option("path", path)
     .option("checkpointLocation", f"{path}.checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def stream_kept(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows that `keep_rows` has stored, as a stream."""
    return spark.readStream.schema(schema).parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def batch_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What `append_once` has stored at `path`; an empty table at first."""
    columns = f"{schema}, batch_id bigint"
    spark.createDataFrame([], columns).write.mode("ignore").partitionBy("batch_id").parquet(path)
    return spark.read.schema(columns).parquet(path)


def append_once(rows: DataFrame, path: str, schema: str, batch_id: int, keys: Sequence[str]) -> None:
    """Append a micro-batch's rows, which `keys` tell apart.

    A batch that runs again after a stop leaves out the rows that its earlier
    attempt stored; only the folder of this batch is listed and read for that.
    """
    spark, folder = rows.sparkSession, f"{path}/batch_id={batch_id}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    before = spark.read.schema(schema).parquet(folder)
    (rows.join(before.select(*keys), list(keys), "left_anti").select(*before.columns)
     .write.mode("append").parquet(folder))
