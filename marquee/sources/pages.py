"""Pages saved as HTML files by any crawler, read as input of the extraction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import SCHEMAS


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Files `<page_kind>/<page_id>.html` in `folder` → page_kind, page_id and html, a row for each file.

    A file is read whole, so line ends, edge white space and a byte-order mark
    stay as they are, and an empty file is an empty text. Bytes that are no
    UTF-8 become replacement characters.
    """
    # The file sources of DataFrames leave out empty files, so the files are read as an RDD. By default it packs
    # small files into few tasks, whatever their number; here every core gets some.
    context = spark.sparkContext
    pairs = context.wholeTextFiles(f"{folder.rstrip('/')}/*/*.html", minPartitions=4 * context.defaultParallelism)
    files = spark.createDataFrame(pairs, "path string, html string")
    name = lambda part: F.regexp_extract("path", r"([^/]+)/([^/]+)\.html$", part)
    return files.select(name(2).try_cast("bigint").alias("page_id"), name(1).alias("page_kind"), "html")


def as_snapshots(pages: DataFrame) -> DataFrame:
    """Saved pages with the columns of a successful fetch, as extraction expects them; what is unknown is null."""
    known = {"status": F.lit(200)}
    return pages.select(*[F.col(f.name) if f.name in pages.columns else
                          known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["page_snapshots"].fields])
