"""Headed CSV sources and sinks that round-trip every text value.

Writers quote every field, double inner quotes and keep edge spaces; readers
take a declared schema (never inferred) and `multiLine` so quoted newlines
survive.  `multiLine` makes a file unsplittable, so convert large CSV exports
to Parquet once and run jobs on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import first_item, null_token_to_null
from marquee.operators.indexing import dense_index
from marquee.sources.tables import CREDIT_TEXT_COLUMNS, SCHEMAS

_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                 "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headed CSV, no index column, to `path`.

    The default refuses an existing folder; pass mode="overwrite" only for a
    folder the caller created itself.
    """
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_csv_indexed(df: DataFrame, path: str, order: list[str], columns: list[str],
                      start: int = 0) -> None:
    """Write `columns` after a blank-headed dense index that follows `order`."""
    indexed = dense_index(df, order, "_idx", start)
    write_csv(indexed.select(F.col("_idx").alias(""), *columns), path)


def write_csv_with_index_column(df: DataFrame, path: str, index: str,
                                columns: list[str]) -> None:
    """Write an existing index column first, under a blank header."""
    write_csv(df.select(F.col(index).alias(""), *columns), path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; header names are not checked."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


CREDIT_CSV_SCHEMA = SCHEMAS["credit_rows"]


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Credit CSV → rows whose empty and null-token values read as null."""
    raw = read_csv(spark, path, CREDIT_CSV_SCHEMA)
    text = [f.name for f in CREDIT_CSV_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return raw.select(*[null_token_to_null(F.col(c)).alias(c) if c in text else F.col(c)
                        for c in raw.columns])


TITLES_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in
      ("title", "cast_name", "tomatometer", "audience_score", "character_name",
       "box_office", "year")]])


def worklist_scan(spark: SparkSession, path: str) -> DataFrame:
    """Titles CSV → (id, title, cast_name, lead_cast) as raw text.

    Empty fields read as ''; tokens such as 'NA' stay text.
    """
    raw = read_csv(spark, path, TITLES_CSV_SCHEMA)
    title = F.coalesce(F.col("title"), F.lit(""))
    cast = F.coalesce(F.col("cast_name"), F.lit(""))
    return raw.select("id", title.alias("title"), cast.alias("cast_name"),
                      first_item(cast).alias("lead_cast"))


INDEXED_CREDITS_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in CREDIT_TEXT_COLUMNS]])


def read_indexed_credits(spark: SparkSession, path: str) -> DataFrame:
    raw = read_csv(spark, path, INDEXED_CREDITS_SCHEMA)
    return raw.select("idx", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                               for c in CREDIT_TEXT_COLUMNS])
