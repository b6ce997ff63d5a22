"""Streaming jobs: a second run on the same folder adds nothing, results
equal the batch jobs, and merges are idempotent."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators import extract as ex
from marquee.operators import reviews as rv
from marquee.plans import credit_jobs, review_jobs
from marquee.sources.tables import SCHEMAS, read_table
from marquee.streaming import jobs, sinks
from support import assert_same, data_dir, duck, rows_of_spark


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_reviews_resumes_without_repeats(spark):
    base, out = data_dir("sf0.01"), folder()
    first = rows_of_spark(jobs.ingest_reviews(spark, base, out))
    again = rows_of_spark(jobs.ingest_reviews(spark, base, out))
    assert first == again and len(first) > 0
    snaps = read_table(spark, base, "page_snapshots")
    ok = snaps.where((F.col("page_kind") == "reviews") & ex.usable(F.col("status"), F.col("html")))
    batch = ex.reviews_of_pages(ex.parse_pages(ok)).drop("date_raw")
    assert first == rows_of_spark(batch)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == snaps.where((F.col("page_kind") == "reviews")
                                           & ~ex.usable(F.col("status"), F.col("html"))).count()


def test_profile_credits_stream(spark):
    base, out = data_dir("sf0.01"), folder()
    first = rows_of_spark(jobs.ingest_profile_credits(spark, base, out))
    assert rows_of_spark(jobs.ingest_profile_credits(spark, base, out)) == first
    keys = {(r[0], r[1], r[2]) for r in first}
    assert len(keys) == len(first)


def test_label_stream_equals_batch(spark):
    base, out = data_dir("sf0.01"), folder()
    got = jobs.label_review_stream(spark, base, out)
    assert_same(got, duck("sf0.01"), review_jobs.LABEL_REVIEWS_SQL)
    assert jobs.label_review_stream(spark, base, out).count() == got.count()


def test_title_sentiment_stream_restart(spark):
    base, out = data_dir("sf0.01"), folder()
    jobs.title_sentiment_stream(spark, base, out)
    again = jobs.title_sentiment_stream(spark, base, out)
    assert_same(again, duck("sf0.01"), review_jobs.TITLE_SENTIMENT_SUMMARY_SQL)


def test_fetch_daily(spark):
    base, out = data_dir("sf0.1"), folder()
    jobs.count_fetches_daily(spark, base, out)
    again = jobs.count_fetches_daily(spark, base, out)
    assert_same(again, duck("sf0.1"), jobs.STREAM_FETCH_DAILY_SQL)


def test_snapshots_delivered_late_and_twice(spark):
    """Newer fetches come first and one file comes again: the current pages are those of one batch."""
    snaps, parts, out = read_table(spark, data_dir("sf0.1"), "page_snapshots"), folder(), folder()
    halves = [snaps.where(F.col("fetched_at") >= "2026-03-01"), snaps.where(F.col("fetched_at") < "2026-03-01")]
    for part in [*halves, halves[0]]:
        part.write.mode("append").parquet(f"{parts}/page_snapshots.parquet")
        current = jobs.merge_snapshot_stream(spark, parts, out)
    assert_same(current, duck("sf0.1"), jobs.MERGE_PAGE_SNAPSHOTS_SQL)


def test_credit_exports_in_any_order(spark):
    base, store = data_dir("sf0.1"), folder()
    credits = read_table(spark, base, "credit_rows")
    files = sorted(r.source_file for r in credits.select("source_file").distinct().collect())
    for names in (files[2:], files[:2], files[:1]):
        latest = jobs.merge_exports(spark, credits.where(F.col("source_file").isin(names)), store)
    assert_same(latest, duck("sf0.1"), credit_jobs.BUILD_TITLES_SQL)


def test_stopped_merge_is_published_by_the_next(spark, monkeypatch):
    credits, store = read_table(spark, data_dir("sf0.01"), "credit_rows"), folder()

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as m:
        m.setattr(jobs, "publish_tables", stop)
        with pytest.raises(InterruptedError):
            jobs.merge_exports(spark, credits, store)
    assert_same(jobs.merge_exports(spark, credits, store), duck("sf0.01"), credit_jobs.BUILD_TITLES_SQL)


def test_batch_that_runs_again_adds_only_what_is_missing(spark):
    path, schema = f"{folder()}/t", "k bigint, n bigint"
    assert sinks.batch_rows(spark, path, schema).count() == 0
    rows = lambda *ks: spark.createDataFrame([(k, 1) for k in ks], schema)
    for batch, those in [(0, (1, 2)), (0, (1, 2, 3)), (1, (1,)), (1, (1,))]:
        sinks.append_once(rows(*those), path, schema, batch, ["k"])
    assert sorted(r.k for r in sinks.batch_rows(spark, path, schema).collect()) == [1, 1, 2, 3]


def test_small_files_share_a_batch(spark):
    parts, out = folder(), folder()
    read_table(spark, data_dir("sf0.001"), "review_rows").repartition(5).write.parquet(f"{parts}/review_rows.parquet")
    seen = []
    sinks.run_batches(sinks.stream_table(spark, parts, "review_rows"), lambda rows, batch_id: seen.append(batch_id), f"{out}/c")
    assert seen == [0]


# Two made-up reviews pages; the second has no reviews.
REVIEW = ('<div class="review-container"><a class="title">{0}</a><span class="display-name-link"><a>Ann</a></span>'
          '<span class="review-date">5 March 2021</span><div class="content">{0} text</div></div>')
PAGE = '<div class="parent"><h3><a>Film</a></h3></div><div id="main">{}</div>'


def snapshot(page_id, day, html, status=200, url="https://reviews.example/title/tt1/reviews/?ref_=tt_ql_urv"):
    return (page_id, "reviews", url, status, html, None, None, datetime(2026, 1, day))


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 3, 2, 1, 0), (2, 0, 4, 1, 3)])
def test_newer_fetch_replaces_all_reviews_of_a_page(spark, order):
    """In any order of arrival, one by one with a restart after each, and with a fetch that comes again."""
    pages = [snapshot(1, 1, PAGE.format(REVIEW.format("Old") + REVIEW.format("Older"))),
             snapshot(2, 5, PAGE.format(REVIEW.format("New"))), snapshot(3, 6, None, 503), snapshot(4, 7, None),
             snapshot(5, 3, PAGE.format(REVIEW.format("Middle") * 3))]
    gone = [snapshot(6, 1, PAGE.format(REVIEW.format("Gone")), url="https://reviews.example/title/tt2/reviews/"),
            snapshot(7, 2, PAGE.format(""), url="https://reviews.example/title/tt2/reviews/")]
    parts, out = folder(), folder()
    for name in ("lexicon", "modifiers"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{parts}/{name}.parquet")
    for batch in [[pages[k]] for k in order] + [gone, pages[:1]]:
        (spark.createDataFrame(batch, SCHEMAS["page_snapshots"]).coalesce(1)
         .write.mode("append").parquet(f"{parts}/page_snapshots.parquet"))
        if batch[0] in (pages[order[2]], pages[0]):
            jobs.current_review_stream(spark, parts, out)
    got = jobs.current_review_stream(spark, parts, out).collect()
    assert [(r.page_id, r.review_pos, r.url, r.review_title) for r in got] == [(2, 1, "https://reviews.example/title/tt1", "New")]


def test_current_reviews_equal_the_batch_result(spark):
    base = data_dir("sf0.1")
    got = jobs.current_review_stream(spark, base, folder())
    pages = ex.parsed_current(read_table(spark, base, "page_snapshots"), "reviews")
    rows = ex.reviews_of_pages(pages).withColumn("review_date", F.col("review_date").cast("string"))
    want = rv.clean_texts(rv.drop_incomplete(rows)).select("page_id", "review_pos", "url", "review_title", "review_text")
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_pages_that_cannot_be_parsed_are_reported(spark, monkeypatch):
    def broken(_):
        raise ValueError("no page")
    monkeypatch.setitem(ex.page_pass._BY_KIND, "reviews", broken)
    out = folder()
    assert jobs.ingest_reviews(spark, data_dir("sf0.001"), out).count() == 0
    assert "unparsable" in {r.reject_reason for r in spark.read.parquet(f"{out}/rejected").collect()}


@pytest.mark.parametrize("table, job", [
    ("page_snapshots", jobs.ingest_reviews), ("page_snapshots", jobs.ingest_profile_credits),
    ("page_snapshots", jobs.count_fetches_daily), ("review_rows", jobs.title_sentiment_stream)])
def test_streams_read_folders_of_files_and_resume(spark, table, job):
    """A table of part files that grows between two runs gives what one file gives."""
    whole, parts = data_dir("sf0.001"), folder()
    for name in ("lexicon", "modifiers"):
        read_table(spark, whole, name).write.parquet(f"{parts}/{name}.parquet")
    rows, key = read_table(spark, whole, table), "page_id" if table == "page_snapshots" else "src_ord"
    out = folder()
    for turn in range(2):
        (rows.where(F.pmod(F.xxhash64(key), F.lit(2)) == turn).repartition(3)
         .write.mode("append").parquet(f"{parts}/{table}.parquet"))
        job(spark, parts, out)
    got = rows_of_spark(job(spark, parts, out))
    assert got == rows_of_spark(job(spark, whole, folder())) and got
