"""Review jobs: DuckDB statements, error bounds of the estimates, properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import is_missing
from marquee.plans import review_jobs as jobs
from support import assert_same, data_dir, duck, rows_of_spark

SQL_JOBS = ["polarity_label", "drop_incomplete", "flatten_newlines", "strip_vote_footer",
            "expand_negations", "cap_reviews", "dedup_reviews", "top_reviewed_titles",
            "review_months", "review_language_mix", "negation_effect", "lexicon_gaps"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql(spark, name):
    assert_same(getattr(jobs, name)(spark, data_dir("sf0.01")), duck("sf0.01"),
                getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["cap_reviews", "dedup_reviews", "drop_incomplete"])
def test_matches_sql_on_odd_rows(spark, name):
    assert_same(getattr(jobs, name)(spark, data_dir("odd")), duck("odd"),
                getattr(jobs, name.upper() + "_SQL"))


def test_distinct_reviewers_within_bounds(spark):
    base = data_dir("sf0.1")
    est = {r.url: (r.rows, r.reviewers_est) for r in jobs.approx_distinct_reviewers(spark, base).collect()}
    reviews = spark.read.parquet(f"{base}/review_rows.parquet")
    exact = {r.url: (r.rows, r.n) for r in reviews.groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("review_author").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for url, (rows, n) in exact.items():
        got_rows, got = est[url]
        assert got_rows == rows
        assert (abs(got - n) <= 1) if n < 20 else (abs(got - n) <= 0.05 * n), (url, got, n)


def test_review_lengths_within_bounds(spark):
    base = data_dir("sf0.1")
    est = {r.url: r for r in jobs.approx_review_lengths(spark, base).collect()}
    reviews = spark.read.parquet(f"{base}/review_rows.parquet")
    lengths = (reviews.where(~is_missing(F.col("review_text")))
               .groupBy("url").agg(F.sort_array(F.collect_list(F.length("review_text"))).alias("l"))
               .collect())
    assert len(est) == len(lengths)
    for r in lengths:
        n = len(r.l)
        p50, p90 = r.l[math.ceil(0.5 * n) - 1], r.l[math.ceil(0.9 * n) - 1]
        e = est[r.url]
        assert e.bodies == n
        assert abs(e.p50 - p50) <= 0.05 * p50 and abs(e.p90 - p90) <= 0.05 * p90, (r.url, e, p50, p90)


def test_dedup_reviews_is_idempotent(spark):
    base = data_dir("odd")
    kept = jobs.dedup_reviews(spark, base)
    assert kept.agg(F.sum("copies")).first()[0] == spark.read.parquet(
        f"{base}/review_rows.parquet").count()
    from marquee.operators.reviews import first_copies
    reviews = spark.read.parquet(f"{base}/review_rows.parquet")
    once = first_copies(reviews).drop("copies")
    again = first_copies(once)
    assert again.where(F.col("copies") != 1).count() == 0
    assert rows_of_spark(again.select("src_ord")) == rows_of_spark(kept.select("src_ord"))


def test_suggestions_label_only_the_bodies_they_learn_from(spark, monkeypatch):
    monkeypatch.setattr(jobs.learning, "recommend_titles", lambda labelled: labelled)
    got = jobs.recommend_titles(spark, data_dir("odd"))
    both = jobs.labelled_reviews(spark, data_dir("odd"))
    assert set(both.columns) - set(got.columns) == {"vader_prediction_rtitle"}
    columns = ["src_ord", "review_author", "url", "vader_prediction_rtext"]
    assert sorted(got.select(columns).collect()) == sorted(both.select(columns).collect()) != []
