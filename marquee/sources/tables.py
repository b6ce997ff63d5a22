"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CREDIT_TEXT_COLUMNS = ("tomatometer", "audience_score", "title", "character_name",
                       "box_office", "year", "cast_name")
REVIEW_FIELDS = ("url", "movie_name", "review_title", "review_text",
                 "review_author", "review_date")

SCHEMAS: dict[str, T.StructType] = {
    "credit_rows": _schema(("src_ord", _L), ("source_file", _S), ("row_index", _L),
                           *[(c, _S) for c in CREDIT_TEXT_COLUMNS]),
    "review_rows": _schema(("src_ord", _L), ("source_file", _S),
                           *[(c, _S) for c in REVIEW_FIELDS]),
    "world_review_rows": _schema(("src_ord", _L), ("source_file", _S),
                                 *[(c, _S) for c in REVIEW_FIELDS]),
    **{name: _schema(("page_id", _L), ("page_kind", _S), ("url", _S),
                     ("status", _I), ("html", _S), ("query_title", _S),
                     ("query_cast", _S), ("fetched_at", T.TimestampType()))
       for name in ("page_snapshots", "recrawl_snapshots")},
    "lexicon": _schema(("token", _S), ("valence", T.DecimalType(4, 2))),
    "modifiers": _schema(("token", _S), ("kind", _S)),
    "idioms": _schema(("phrase", _S), ("valence", T.DecimalType(4, 2))),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from `base_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
