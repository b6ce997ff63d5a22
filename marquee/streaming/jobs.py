"""Streaming ingest, streaming labelling and merges of late deliveries.

Each job keeps its progress and tables under an output folder.  Running a job
again on the same folder resumes where it stopped and adds nothing for input
it has already consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import credits as cr
from marquee.operators import extract as ex
from marquee.operators import reviews as rv
from marquee.operators.sentiment import label_columns
from marquee.session import fresh_work_path
from marquee.sources import csv as csvio
from marquee.sources.publish import publish_tables, read_published
from marquee.sources.tables import read_table
from marquee.streaming.sinks import (
    append_once, batch_rows, keep_rows, run_batches, stream_kept, stream_table)

REVIEW_ROW_SCHEMA = ("page_id bigint, review_pos int, url string, movie_name string, "
                     "review_title string, review_text string, review_author string, "
                     "review_date date")
REJECTED_SCHEMA = "page_id bigint, url string, reject_reason string"


def parse_stream(spark: SparkSession, base_dir: str, kind: str, out_dir: str) -> DataFrame:
    """Parse the snapshots of one kind as they arrive and keep the fields in `out_dir`.

    Returns the kept pages as a stream, so that every table made from them
    starts from one page pass.
    """
    pages = stream_table(spark, base_dir, "page_snapshots").where(F.col("page_kind") == kind)
    parsed = ex.parse_pages(pages)
    keep_rows(parsed, f"{out_dir}/pages")
    return stream_kept(spark, f"{out_dir}/pages", parsed.schema)


def ingest_reviews(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Stream snapshots; append the reviews of every usable reviews snapshot, and report the others."""
    pages = parse_stream(spark, base_dir, "reviews", out_dir)
    keep_rows(ex.reviews_of_pages(pages).drop("date_raw"), f"{out_dir}/reviews")
    keep_rows(ex.unused_pages(pages), f"{out_dir}/rejected")
    return spark.read.schema(REVIEW_ROW_SCHEMA).parquet(f"{out_dir}/reviews")


def incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_reviews(spark, base_dir, fresh_work_path(spark, "ingest_reviews"))


CREDIT_ROW_SCHEMA = ("page_id bigint, table_kind string, row_pos int, url string, "
                     "tomatometer string, audience_score string, title string, "
                     "character_name string, box_office string, year string, cast_name string")


def ingest_profile_credits(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Stream snapshots; append the film and TV credit rows of every usable
    profile snapshot, and report the profile snapshots that yield none."""
    pages = parse_stream(spark, base_dir, "profile", out_dir)
    keep_rows(ex.credit_rows_of_pages(pages).select("page_id", "table_kind", "row_pos", "url", *ex.CREDIT_NAMES),
              f"{out_dir}/credits")
    keep_rows(ex.unused_pages(pages), f"{out_dir}/rejected")
    return spark.read.schema(CREDIT_ROW_SCHEMA).parquet(f"{out_dir}/credits")


def stream_profile_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_profile_credits(spark, base_dir, fresh_work_path(spark, "profile_credits"))


LABELLED_SCHEMA = ("src_ord bigint, url string, movie_name string, review_title string, "
                   "review_text string, review_author string, review_date string, "
                   "vader_prediction_rtitle string, vader_prediction_rtext string")


def label_review_stream(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Label exported reviews batch by batch as they arrive."""
    lexicon = read_table(spark, base_dir, "lexicon")
    modifiers = read_table(spark, base_dir, "modifiers")
    labelled = f"{out_dir}/labelled"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(rv.label_reviews(batch, lexicon, modifiers), labelled, LABELLED_SCHEMA, batch_id, ["src_ord"])

    run_batches(stream_table(spark, base_dir, "review_rows"), handle, f"{labelled}.checkpoint")
    return batch_rows(spark, labelled, LABELLED_SCHEMA).drop("batch_id")


def stream_label_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_review_stream(spark, base_dir, fresh_work_path(spark, "label_stream"))


PAGE_REVIEWS_SCHEMA = ("page_id bigint, url string, fetched_at timestamp, reviews array<struct<review_pos:int,"
                       "url:string,review_title:string,review_text:string,title_label:string,text_label:string>>")


def labelled_pages(pages: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per reviews page with all its complete reviews, labelled; a page without any keeps its row."""
    key, labels = ["page_id", "review_pos"], {"review_title": "title_label", "review_text": "text_label"}
    pages = pages.dropDuplicates(["page_id"])
    reviews = ex.reviews_of_pages(pages).withColumn("review_date", F.col("review_date").cast("string"))
    complete = rv.clean_texts(rv.drop_incomplete(reviews)).select(*key, "url", *labels)
    rows = label_columns(complete, key, labels, lexicon, modifiers)
    per_page = rows.groupBy("page_id").agg(F.array_sort(F.collect_list(
        F.struct("review_pos", "url", "review_title", "review_text", "title_label", "text_label"))).alias("reviews"))
    return pages.select("page_id", "url", "fetched_at").join(per_page, "page_id", "left")


def current_review_stream(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The labelled reviews of every title page as it was fetched last.

    A page is stored as one row that holds all its reviews, so a newer fetch
    replaces the reviews of an older one at once, even by none. Which fetch is
    the newest is decided over the stored pages, whatever order they came in.
    """
    lexicon = read_table(spark, base_dir, "lexicon")
    modifiers = read_table(spark, base_dir, "modifiers")
    path = f"{out_dir}/page_reviews"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(labelled_pages(batch, lexicon, modifiers), path, PAGE_REVIEWS_SCHEMA, batch_id, ["page_id"])

    pages = parse_stream(spark, base_dir, "reviews", out_dir)
    run_batches(pages.where("problem is null and parse_error is null"), handle, f"{path}.checkpoint")
    kept = batch_rows(spark, path, PAGE_REVIEWS_SCHEMA)
    # A page that was delivered twice is stored in two batches; one of them counts.
    newest = kept.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "batch_id")).alias("at"))
    current = kept.join(newest.select("at.page_id", "at.batch_id"), ["page_id", "batch_id"], "left_semi")
    return current.select("page_id", F.explode("reviews").alias("r")).select(
        "page_id", "r.review_pos", "r.url", "r.review_title", "r.review_text",
        F.col("r.title_label").alias("vader_prediction_rtitle"), F.col("r.text_label").alias("vader_prediction_rtext"))


def stream_current_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_review_stream(spark, base_dir, fresh_work_path(spark, "current_reviews"))


def fetch_day(ts_col: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / 86_400_000_000).cast("int"))


def count_fetches_daily(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fetch counts per (UTC day, kind, status).

    The stream keeps three narrow columns of every snapshot; a late one counts
    in its own day, since the counts are taken over all that is kept.
    """
    snapshots = stream_table(spark, base_dir, "page_snapshots")
    keep_rows(snapshots.select(fetch_day("fetched_at").alias("day"), "page_kind", "status"), f"{out_dir}/fetches")
    fetches = spark.read.schema("day date, page_kind string, status int").parquet(f"{out_dir}/fetches")
    return fetches.groupBy("day", "page_kind", "status").agg(F.count(F.lit(1)).alias("fetches"))


def stream_fetch_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_fetches_daily(spark, base_dir, fresh_work_path(spark, "fetch_daily"))


SUMMARY_SCHEMA = ("url string, reviews bigint, positive bigint, neutral bigint, "
                  "negative bigint, title_positive bigint")
_SUMMARY_COUNTS = ("reviews", "positive", "neutral", "negative", "title_positive")


def title_sentiment_stream(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Per-title review and sentiment counts, updated batch by batch.

    Each batch appends its own counts once; a title's counts are their sums.
    """
    lexicon = read_table(spark, base_dir, "lexicon")
    modifiers = read_table(spark, base_dir, "modifiers")
    path = f"{out_dir}/summary"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = rv.title_sentiment_summary(rv.label_reviews(batch, lexicon, modifiers))
        append_once(counts, path, SUMMARY_SCHEMA, batch_id, ["url"])

    run_batches(stream_table(spark, base_dir, "review_rows"), handle, f"{path}.checkpoint")
    return batch_rows(spark, path, SUMMARY_SCHEMA).groupBy("url").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _SUMMARY_COUNTS])


def stream_title_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_sentiment_stream(spark, base_dir, fresh_work_path(spark, "title_sentiment"))


MERGED_SCHEMA = ("url string, page_id bigint, page_kind string, status int, "
                 "fetched_at timestamp, html string")


def merge_snapshot_stream(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The current snapshot of every url over all that have arrived: the usable one fetched last.

    Every usable snapshot is stored once. The current ones are chosen by narrow
    columns and the place of their row, so no page body is moved, and a snapshot
    that was delivered twice gives one row.
    """
    usable = stream_table(spark, base_dir, "page_snapshots").where(ex.usable_filter(F.col("status"), F.col("html")))
    keep_rows(usable.select("url", "page_id", "page_kind", "status", "fetched_at", "html"), f"{out_dir}/snapshots")
    kept = spark.read.schema(MERGED_SCHEMA).parquet(f"{out_dir}/snapshots").select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    newest = kept.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "file", "row")).alias("at"))
    return kept.join(newest.select("at.file", "at.row"), ["file", "row"], "left_semi").drop("file", "row")


def merge_page_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_snapshot_stream(spark, base_dir, fresh_work_path(spark, "merged_snapshots"))


def merge_exports(spark: SparkSession, delivered: DataFrame, store: str) -> DataFrame:
    """Merge delivered export files (credit rows) and publish the titles table over all received so far.

    Any number of files can be merged at once. Rows received before are left
    out, so a file may come again; the titles are published whole in `store`,
    as headed CSV with a leading index, also when an earlier call was stopped
    before it did so.
    """
    path = f"{store}/received"
    delivered.limit(0).write.mode("ignore").parquet(path)
    before = spark.read.schema(delivered.schema).parquet(path)
    delivered.join(before.select("src_ord"), "src_ord", "left_anti").select(*delivered.columns).write.mode("append").parquet(path)
    titles = cr.build_titles(spark.read.schema(delivered.schema).parquet(path))
    publish_tables(spark, store, {"titles": titles.withColumnRenamed("id", "")})
    return read_published(spark, store, "titles", csvio.TITLES_CSV_SCHEMA).fillna("")


def merge_credit_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all export files that wait in the credit table."""
    return merge_exports(spark, read_table(spark, base_dir, "credit_rows"), fresh_work_path(spark, "credit_exports"))


# --- DuckDB statements of the final results ------------------------------------

STREAM_FETCH_DAILY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, page_kind, status, count(*) AS fetches
FROM page_snapshots GROUP BY ALL"""

MERGE_PAGE_SNAPSHOTS_SQL = """
SELECT url, page_id, page_kind, status, fetched_at, html FROM page_snapshots
WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1"""
