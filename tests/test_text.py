"""Column helpers on literal values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators import extract as ex


# All names, addresses and review texts below are made up for the tests.


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("name,slug", [
    ("Conan O'Brien", "conan_obrien"), ("Samuel L. Jackson", "samuel_jackson"),
    ("Robert Downey Jr.", "robert_jr."), ("Cher", "cher"), ("Al  Reed", "al__reed"),
    (" Al Reed", "_al_reed"),
])
def test_actor_slug(spark, name, slug):
    assert one(spark, tx.actor_slug, name) == slug


@pytest.mark.parametrize("raw,folded", [
    ("zoë_peña", "zoe_pena"), ("strauß", "strauss"), ("ÆLFRED_łódź", "AELFRED_lodź"),
])
def test_fold_accents(spark, raw, folded):
    assert one(spark, tx.fold_accents, raw) == folded
    assert one(spark, lambda c: tx.fold_accents(tx.fold_accents(c)), raw) == folded


def test_profile_url(spark):
    assert one(spark, tx.profile_url, "zoë_o.k") == "https://critics.example/celebrity/zoe_o.k"


@pytest.mark.parametrize("url,out", [
    ("https://x.example/title/tt1/reviews/?ref_=tt_ql_urv", "https://x.example/title/tt1"),
    ("https://x.example/title/tt1/reviews/?ref_=tt_ov_rt", "https://x.example/title/tt1/reviews/?ref_=tt_ov_rt"),
])
def test_title_url(spark, url, out):
    assert one(spark, tx.title_url, url) == out


@pytest.mark.parametrize("raw,date", [
    ("5 March 2021", dt.date(2021, 3, 5)), ("5  march 2021 ", dt.date(2021, 3, 5)),
    ("31 February 2021", None), ("5 Mar 2021", None), ("2021-03-05", None),
])
def test_review_date(spark, raw, date):
    assert one(spark, tx.review_date, raw) == date


@pytest.mark.parametrize("raw,date", [
    ("Jul 9, 1956", dt.date(1956, 7, 9)), ("Not Available", None), ("July 09, 1956", None),
])
def test_birth_date(spark, raw, date):
    assert one(spark, tx.birth_date, raw) == date


@pytest.mark.parametrize("raw,out", [
    ("\n Birthday:\n  Jul 9, 1956\n", "Jul 9, 1956"),
    ("Birthday:\nJul 9, 1956", "Birthday:Jul 9, 1956"),
])
def test_strip_field_label(spark, raw, out):
    assert one(spark, lambda c: tx.strip_label(c, "Birthday: "), raw) == out


def test_clean_pad_compact(spark):
    df = spark.createDataFrame([(["90%", "80%", "Show", "Host", "2019"],),
                                (["90%", "80%", "Film", "", "$1M", "2001"],),
                                ([" \n 9%\n", "　x "],)], "c array<string>")
    cleaned = df.select(F.transform("c", tx.clean_cell).alias("c"))
    out = cleaned.select(ex.compact_cells(ex.pad_cells(F.col("c")), F.lit("Al")).alias("v"))
    assert [r.v for r in out.collect()] == [
        ["90%", "80%", "Show", "Host", "-", "2019", "Al"],
        ["90%", "80%", "Film", "$1M", "2001", "Al"],
        ["9%", "x", "Al"]]
    named = out.select(*ex.name_positional(F.col("v"))).collect()
    assert named[1].year == "Al" and named[1].cast_name is None
    aligned = cleaned.select(ex.compact_cells(ex.pad_cells(F.col("c")), F.lit("Al"),
                                              keep_empty_cells=True).alias("v")).collect()
    assert aligned[1].v == ["90%", "80%", "Film", "", "$1M", "2001", "Al"]


@pytest.mark.parametrize("raw,out", [
    ("Fine. 3 out of 4 found this helpful. Was this review helpful? Sign in to vote. Permalink",
     "Fine.  "),
    ("1,234 out of 2,345 found this helpful. Was this review helpful? Sign in to vote. Permalink",
     "1,234 out of 2,345 found this helpful. Was this review helpful? Sign in to vote. Permalink"),
    ("٣ out of ٤ found this helpful! Was this review helpful? Sign in to vote! Permalink end",
     "  end"),
    ("3 out of 4 found this helpful\n Was this review helpful? Sign in to vote. Permalink",
     "3 out of 4 found this helpful\n Was this review helpful? Sign in to vote. Permalink"),
])
def test_strip_vote_footer(spark, raw, out):
    assert one(spark, tx.strip_vote_footer, raw) == out


def test_expand_negations(spark):
    assert one(spark, tx.expand_negations, "I don't care, can't, don’t") == \
        "I do not care, ca not, don’t"


@pytest.mark.parametrize("score,label", [(0.05, "positive"), (0.0499, "neutral"), (0.0, "neutral"),
                                         (-0.0499, "neutral"), (-0.05, "negative")])
def test_polarity_label(spark, score, label):
    assert one(spark, tx.polarity_label, score, "double") == label


def test_listing_range_and_counts(spark):
    assert one(spark, tx.listing_range_end, "1,001-1,050 of 9,000 names.", "string") == 1050
    assert one(spark, tx.listing_range_end, "names.", "string") is None
    assert one(spark, tx.leading_int, "1,234 Reviews", "string") == 1234
    assert one(spark, tx.leading_int, "Reviews", "string") is None


def test_flatten_newlines(spark):
    assert one(spark, tx.flatten_newlines, "a\n\nb\r\n ") == "a  b\r  "
