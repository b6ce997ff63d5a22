"""Credit roll-up: literal cases, properties and DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import credits as ops
from marquee.plans import credit_jobs as jobs
from marquee.sources.tables import SCHEMAS
from support import assert_same, data_dir, duck, rows_of_spark

# Invented credit rows: one release has a repeated actor, an empty character
# and a later score drift; the other has a year list and a null score.
HARBOR = [
    (0, "f.csv", 0, "91%", "88%", "Harbor", "Ann", "$1.2M", "2001", "Zoe Park"),
    (1, "f.csv", 1, "91%", "70%", "Harbor", "Twin", "$1.2M", "2002", "Zoe Park"),
    (2, "f.csv", 2, "91%", "70%", "Harbor", None, "$1.2M", "2002", "Al Reed"),
    (3, "f.csv", 3, "91%", "70%", "Harbor", "Bob", "$1.2M", "2002", "Max Vale"),
    (4, "f.csv", 4, "100%", None, "Harbor", "Host", "-", "2019, 2021", "Al Reed"),
    (5, "f.csv", 5, "100%", "55%", "Harbor", "Guest", "-", "2020", "Zoe Park"),
]


@pytest.fixture()
def harbor(spark):
    return spark.createDataFrame(HARBOR, SCHEMAS["credit_rows"])


def test_build_titles_literal(harbor):
    got = [tuple(r) for r in ops.build_titles(harbor).orderBy("id").collect()]
    assert got == [
        (0, "Harbor", "Al Reed, Zoe Park", "100%", "", "Host, Guest", "-", "2019"),
        (1, "Harbor", "Zoe Park, Al Reed, Max Vale", "91%", "88%", "Ann, , Bob", "$1.2M", "2001"),
    ]


def test_null_tokens_become_empty(spark):
    rows = [(i, "f", i, tok, "1%", "T", "c", "-", "2000", "A") for i, tok in
            enumerate(["NA", "None", "null", "#N/A", " NA", "none"])]
    df = ops.normalize_credits(spark.createDataFrame(rows, SCHEMAS["credit_rows"]))
    assert [r.tomatometer for r in df.orderBy("src_ord").collect()] == ["", "", "", "", " NA", "none"]


def test_dedup_is_idempotent_and_partition_free(spark, harbor):
    once = ops.dedup_credits(ops.normalize_credits(harbor))
    twice = ops.dedup_credits(once)
    assert rows_of_spark(once) == rows_of_spark(twice)
    spread = ops.dedup_credits(ops.normalize_credits(harbor.repartition(5)))
    assert rows_of_spark(spread) == rows_of_spark(once)


def test_filter_crew_roles_is_case_sensitive(spark):
    roles = ["Executive Producer", "Co-Producer", "producer", "Host", None, "Writer (story)"]
    rows = [(i, "f", i, "1%", "1%", "T", r, "-", "2000", "A") for i, r in enumerate(roles)]
    kept = ops.filter_crew_roles(ops.fill_nulls(spark.createDataFrame(rows, SCHEMAS["credit_rows"])))
    assert sorted(r.character_name for r in kept.collect()) == ["", "Host", "producer"]


def test_role_filters(harbor):
    filled = ops.fill_nulls(harbor)
    keep = lambda **how: [r.src_ord for r in ops.filter_crew_roles(filled, ["Ho", "Bob"], **how).orderBy("src_ord").collect()]
    assert keep() == [0, 1, 2, 5] and keep(inverse=True) == [3, 4]
    assert keep(exact=True) == [0, 1, 2, 4, 5] and keep(exact=True, inverse=True) == [3]


def test_title_cast_and_crew(harbor):
    cast = ops.title_cast(harbor).first()
    assert tuple(cast) == ("Harbor", ["Zoe Park", "Al Reed", "Max Vale"], 3, 2, "Zoe Park")
    crew = ops.title_crew(harbor, ["Twin", "Gues", "Ann"]).orderBy("role").collect()
    assert [(r.tomatometer, r.role, r.names) for r in crew] == [
        ("91%", "Ann", ["Zoe Park"]), ("100%", "Gues", ["Zoe Park"]), ("91%", "Twin", ["Zoe Park"])]
    assert ops.title_crew(harbor, ["Gues"], exact=True).isEmpty()


def test_lead_cast(spark):
    titles = spark.createDataFrame(
        [(0, "a", "Zoe Park, Al Reed"), (1, "b", "Sam Lee, Jr., Al Reed"), (2, "c", "")],
        "id bigint, title string, cast_name string")
    assert [r.lead_cast for r in ops.lead_cast(titles).orderBy("id").collect()] == \
        ["Zoe Park", "Sam Lee", ""]


def test_validate_reasons(spark):
    rows = [(0, "f", 0, "1%", "1%", "T", "c", "-", "Al Reed", None),
            (1, "f", 1, "1%", "1%", "  ", "c", "-", "2001", "A"),
            (2, "f", 2, "1%", "1%", "T", "c", "-", "2001", "NA"),
            (3, "f", 3, "1%", "1%", "T", "c", "-", "2001", "A")]
    flagged = ops.flag_credit_rows(spark.createDataFrame(rows, SCHEMAS["credit_rows"]))
    got = {r.src_ord: (r.valid, r.reason) for r in flagged.collect()}
    assert got == {0: (False, "shifted"), 1: (False, "no_title"), 2: (True, None), 3: (True, None)}


def test_sort_titles_binary_order(spark):
    rows = [(i, "f", i, tm, "1%", t, "c", "-", "2000", "A") for i, (t, tm) in
            enumerate([("alpha", "9%"), ("Zeta", "9%"), ("Zeta", "100%"), ("", "5%")])]
    out = ops.sort_titles(spark.createDataFrame(rows, SCHEMAS["credit_rows"])).orderBy("pos")
    assert [(r.title, r.tomatometer) for r in out.collect()] == \
        [("", "5%"), ("Zeta", "100%"), ("Zeta", "9%"), ("alpha", "9%")]


SQL_JOBS = ["build_titles", "dedup_credits", "group_credits", "first_values", "sort_titles",
            "cast_by_title", "head_rows", "non_null_counts", "rename_columns", "drop_index",
            "fill_nulls", "filter_crew_roles", "actor_title_counts", "validate_credit_rows",
            "union_shards", "lead_cast", "csv_scan", "worklist_scan", "csv_sink_indexed",
            "score_drift_titles", "title_crew", "title_cast_report"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql(spark, name):
    assert_same(getattr(jobs, name)(spark, data_dir("sf0.01")), duck("sf0.01"),
                getattr(jobs, name.upper() + "_SQL"))


def test_sample_rows_are_title_rows(spark):
    base = data_dir("sf0.01")
    titles = jobs.titles_table(spark, base)
    sample = jobs.sample_rows(spark, base)
    assert sample.count() == min(50, titles.count())
    assert sample.select("id").distinct().count() == sample.count()
    assert sample.exceptAll(titles).count() == 0


def test_dense_index_has_no_gaps(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("k", (F.col("id") * 7919) % 1000)
    from marquee.operators.indexing import dense_index
    out = dense_index(df, ["k"], "ix", start=1)
    assert sorted(r.ix for r in out.collect()) == list(range(1, 1001))
    assert out.where(F.col("ix") != F.col("k") + 1).count() == 0


def test_ordered_lists_split_into_slices_matches_one_slice(spark):
    credits = ops.normalize_credits(spark.read.parquet(f"{data_dir('sf0.01')}/credit_rows.parquet"))
    whole = ops.ordered_lists(credits, ["title"], ["cast_name", "character_name"],
                              firsts=["year"], slice_positions=1 << 40)
    sliced = ops.ordered_lists(credits, ["title"], ["cast_name", "character_name"],
                               firsts=["year"], slice_positions=2)
    assert rows_of_spark(sliced) == rows_of_spark(whole)
    literal = ops.ordered_lists(ops.normalize_credits(spark.createDataFrame(HARBOR, SCHEMAS["credit_rows"])),
                                ["title"], ["character_name"], slice_positions=1)
    assert literal.first().character_name == "Ann, Twin, , Bob, Host, Guest"
