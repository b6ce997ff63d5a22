"""Reports over credits, reviews and two crawls against literal results; all names and texts are made up."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from marquee.operators import credits as cr
from marquee.operators import extract as ex
from marquee.operators import reviews as rv
from marquee.plans import credit_jobs, dataset_jobs, review_jobs
from marquee.sources.tables import SCHEMAS
from support import assert_same, data_dir, duck


def parsed(spark, pages):
    """Parsed pages from (page_id, kind, url, html)."""
    rows = [(i, kind, url, 200, html, None, None, datetime(2026, 1, 1)) for i, kind, url, html in pages]
    return ex.parse_pages(spark.createDataFrame(rows, SCHEMAS["page_snapshots"]))


def credits(spark, rows):
    """Credit rows from (title, tomatometer, cast name)."""
    full = [(k, "f", k, score, "", title, "", "-", "2001", name) for k, (title, score, name) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["credit_rows"])


def test_grouping_reports_and_sql(spark):
    con = duck("sf0.01")
    assert_same(credit_jobs.grouping_effect(spark, data_dir("sf0.01")), con, credit_jobs.GROUPING_EFFECT_SQL)
    assert_same(credit_jobs.box_office_by_year(spark, data_dir("sf0.01")), con, credit_jobs.BOX_OFFICE_BY_YEAR_SQL)


def test_titles_with_other_keys(spark):
    rows = credits(spark, [("A", "1%", "Ann"), ("A", "2%", "Ann"), ("NA", "1%", "Bob"), ("", "1%", "Cyd")])
    titles = lambda **keys: sorted((r.title, r.tomatometer, r.cast_name) for r in cr.build_titles(rows, **keys).collect())
    assert titles() == [("", "1%", "Bob, Cyd"), ("A", "1%", "Ann"), ("A", "2%", "Ann")]
    assert titles(null_tokens=("",), dedup_key=("cast_name", "title"), release_key=("title",)) == [
        ("", "1%", "Cyd"), ("A", "1%", "Ann"), ("NA", "1%", "Bob")]


def test_dollars(spark):
    cases = {"$12.3M": 12_300_000, "$456.0K": 456_000, "$1B": 10 ** 9, "$1.0009K": 1000, "-": None, "$12": None, "12M": None, " $1M": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cases], "figure string")
    assert {r.figure: r.d for r in rows.select("figure", cr.dollars(F.col("figure")).alias("d")).collect()} == cases


def test_actor_distances_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(f"T{rng.randint(0, 40)}", rng.choice(["1%", "2%"]), f"a{rng.randint(0, 50)}") for _ in range(90)] + [("Alone", "", "hermit"), ("", "", "lost")]
    casts = {}
    for title, score, name in rows[:-1]:
        casts.setdefault((title, score), set()).add(name)
    titles = {n: sum(n in c for c in casts.values()) for n in set().union(*casts.values())}
    start = min(titles, key=lambda n: (-titles[n], n))
    distance, newest = {start: 0}, {start}
    while newest:
        newest = {n for c in casts.values() if c & newest for n in c} - set(distance)
        distance |= dict.fromkeys(newest, max(distance.values()) + 1)
    got = {r.cast_name: (r.distance, r.titles) for r in cr.actor_distances(credits(spark, rows)).collect()}
    assert got == {n: (distance.get(n), titles[n]) for n in titles} and got["hermit"] == (None, 1)
    assert cr.actor_distances(credits(spark, rows), "hermit").where("distance is not null").count() == 1


def test_keywords_set_titles_apart(spark):
    rows = [("u/1", "Space, ship space"), ("u/1/reviews/", "ship! and"), ("u/2", "and a horse"), ("u/3", "and")]
    got = rv.title_keywords(spark.createDataFrame(rows, "url string, review_text string")).orderBy("title_url", "position").collect()
    weight = lambda share, titles: round(share * math.log(3 / titles), 6)
    assert [tuple(r) for r in got] == [("u/1", 1, "ship", 2, weight(1, 1)), ("u/1", 2, "space", 1, weight(0.5, 1)), ("u/2", 1, "horse", 1, weight(1, 1))]


def test_reviews_keep_their_own_fields(spark):
    box = lambda title, author: (f'<div class="review-container">{title}<div class="content">Text</div>'
                                 f'{author}<span class="review-date">5 March 2021</span></div>')
    title, author = '<a class="title">{}</a>', '<span class="display-name-link"><a>{}</a></span>'
    page = '<div id="main">{}</div>'
    pages = [(1, "reviews", "u1", page.format(box(title.format("A"), author.format("Ann")) + box("", author.format("Bob")) + box(title.format("C"), ""))),
             (2, "reviews", "u2", page.format(box(title.format("D"), author.format("Dan"))))]
    got = ex.own_reviews(parsed(spark, pages)).orderBy("page_url", "review_pos").collect()
    assert [(r.page_url, r.review_pos, r.review_title, r.review_author, r.repaired) for r in got] == [
        ("u1", 1, "A", "Ann", False), ("u1", 2, None, "Bob", True), ("u1", 3, "C", None, True), ("u2", 1, "D", "Dan", False)]


def test_credit_changes_between_two_crawls(spark):
    head = ('<h1 class="celebrity-bio__h1">Ann</h1><img class="celebrity-bio__hero-img" data-src="p">'
            '<p data-qa="celebrity-bio-bday">b</p><p data-qa="celebrity-bio-birthplace">c</p>')
    film = lambda *rows: head + '<table data-qa="celebrity-filmography-movies"><tbody>' + "".join(
        f"<tr><td>{score}<td>1%<td>{title}<td>Role<td>-<td>2001" for title, score in rows) + "</tbody></table>"
    before = parsed(spark, [(1, "profile", "u1", film(("Same", "5%"), ("Gone", "6%"), ("Score", "7%"), ("Twice", "8%"))), (2, "profile", "u2", film(("X", "1%")))])
    after = parsed(spark, [(3, "profile", "u1", film(("Twice", "8%"), ("Twice", "8%"), ("Score", "9%"), ("New", "1%"), ("Same", "5%"))), (4, "profile", "u2", "")])
    got = {r.title: tuple(r)[2:] for r in ex.credit_changes(before, after).collect()}
    assert got == {"Gone": ("removed", 1, 0, "6%", None), "Score": ("changed", 1, 1, "7%", "9%"), "Twice": ("changed", 1, 2, "8%", "8%"),
                   "New": ("added", 0, 1, None, "1%")}


def test_table_changes_count_repeated_rows(spark):
    table = lambda *rows: spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id int, a string, b int")
    before, after = {"t": table(("x", 1), ("x", 1), ("y", None))}, {"t": table(("y", None), ("x", 1), ("z", 2))}
    assert [tuple(r) for r in dataset_jobs.table_changes(before, after).collect()] == [("t", 3, 3, 1, 1, 2)]
    assert [tuple(r) for r in dataset_jobs.table_changes({"t": table()}, {"t": table()}).collect()] == [("t", 0, 0, 0, 0, 0)]


def test_words_are_not_gathered_by_review(spark):
    """Repeats of a word are dropped inside a review's row, so no grouping holds every word of every review."""
    gaps = review_jobs.lexicon_gaps(spark, data_dir("sf0.001"))
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^\]]*src_ord[^\]]*word", plan)
