"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_work_path

# White space that separates words: space, tab, line feed, vertical tab, form
# feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"

# A lookup table within this many rows may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row.

    A column mentioned inside a lambda would be computed again for every
    element; as the lambda's own argument it is computed before the call.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back: cuts the lineage,
    survives lost executors, and lets the optimizer see the real size."""
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow lookup table for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most `rows` rows, so that work on one never takes a whole batch's size again.

    Arrow retains freed memory for later use; it is given back after each batch,
    since a Python worker that waits for its next task would hold it all the time.
    """
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
        pa.default_memory_pool().release_unused()


def spare_names(df: DataFrame, count: int) -> list[str]:
    """Names for helper columns that no column of `df` has, in any case."""
    taken = {c.lower() for c in df.columns}
    return [name for k in range(count + len(taken)) if (name := f"_{k}") not in taken][:count]


def words(text: Column) -> Column:
    """The words of a text: maximal runs without white space."""
    return F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "")
