"""Page extraction on literal pages, a rendered round trip, and page choice.

All page bodies, names and reviews below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.functions import html as page_pass
from marquee.operators import extract as ex
from marquee.plans import page_jobs as jobs
from marquee.sources.tables import SCHEMAS
from support import assert_same, data_dir, duck

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

LISTING = """<html><head><script>var s = "<h3 class=\\"lister-item-header\\"><a>Decoy</a></h3>";</script></head>
<body><div class="desc"><span>1,001-1,002 of 9,000 names.</span></div>
<h3 class="lister-item-header"><span>1.</span>
<a href="/name/1">
  Zoe &amp; Park
  </a></h3>
<h3 class="lister-item-header extra"><a href="/name/x">Not Counted</a></h3>
<h3 class="lister-item-header"><a href="/name/2">Al Reed</a></h3></body></html>"""

PROFILE = """<h1 class="celebrity-bio__h1 big">
   Zoe Park
   </h1>
<img class="celebrity-bio__hero-img js-lazy" data-src="https://img.example/1.jpg" src="data:,">
<p data-qa="celebrity-bio-bday">
  Birthday:
  Jul 9, 1956
</p>
<p data-qa="celebrity-bio-birthplace">Birthplace: Oslo, Norway</p>
<script>var t = '<table data-qa="celebrity-filmography-movies"><tbody><tr><td>x</td></tr></tbody></table>';</script>
<table data-qa="celebrity-filmography-movies"><thead><tr><th>Score</th></tr></thead><tbody>
<tr><td> 91% </td><td>88%</td><td><a href="/m/1">Harbor</a></td><td>Ann</td><td>$1.2M</td><td>2001</td></tr>
<tr><td>50%<td>40%<td>Dock &lt;2&gt;<td><td>-<td>2003</tr>
<tr><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td></tr>
</tbody></table>
<table data-qa="celebrity-filmography-tv"><tbody>
<tr><td>100%</td><td>55%</td><td>Harbor</td><td>Guest</td><td>2020</td></tr></tbody></table>"""

PROFILE_NO_FILMS = """<h1 class="celebrity-bio__h1">Al Reed</h1>
<img class="celebrity-bio__hero-img" data-src="https://img.example/2.jpg">
<p data-qa="celebrity-bio-bday">Birthday: Not Available</p>
<p data-qa="celebrity-bio-birthplace">Birthplace: Rome</p>
<table data-qa="celebrity-filmography-tv"><tbody>
<tr><td>10%</td><td>20%</td><td>Show</td><td>Host</td><td>2019</td></tr></tbody></table>"""

PROFILE_NO_PICTURE = """<h1 class="celebrity-bio__h1">Max Vale</h1>
<p data-qa="celebrity-bio-bday">Birthday: Jan 1, 1970</p>
<p data-qa="celebrity-bio-birthplace">Birthplace: Bern</p>"""

SEARCH = """<div class="lister-item-content"><h3><a href="/title/tt77/?ref_=adv_li_tt">Harbor</a></h3></div>
<div class="lister-item-content x"><h3><a href="/title/tt99/">Other</a></h3></div>
<div class="lister-item-content"><h3><a href="/name/nm1/">No id</a></h3></div>"""


def review(title, author, date, body):
    who = f'<span class="display-name-link"><a href="/u">{author}</a></span>' if author else ""
    return (f'<div class="review-container"><a class="title" href="/r"> {title}\n</a>'
            f'<div>{who}<span class="review-date">{date}</span></div>'
            f'<div class="content"><div class="text">{body}</div></div></div>')


REVIEWS = ('<div id="main"><div class="parent"><h3><a href="/title/tt77/">Harbor</a></h3></div>'
           '<div class="header"><div><span>1,234 Reviews</span></div></div>'
           + review("Good", "user1", "5 March 2021", "Line one<br>line   two &amp; more")
           + review("Meh", None, "6 March 2021", "No author here")
           + review("Bad", "user3", "31 February 2021", "Third")
           + "</div>")


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["page_snapshots"])


@pytest.fixture()
def pages(spark):
    return snapshots(spark, [
        (1, "listing", "https://names.example/l1", 200, LISTING, None, None, T0),
        (2, "profile", "https://critics.example/celebrity/zoe_park", 200, PROFILE, None, None, T0),
        (3, "profile", "https://critics.example/celebrity/al_reed", 200, PROFILE_NO_FILMS, None, None, T0),
        (4, "profile", "https://critics.example/celebrity/max_vale", 200, PROFILE_NO_PICTURE, None, None, T0),
        (5, "search", "https://reviews.example/search?q=1", 200, SEARCH, "Harbor", "Zoe Park", T0),
        (6, "reviews", "https://reviews.example/title/tt77/reviews/?ref_=tt_ql_urv", 200, REVIEWS,
         None, None, T0),
        (7, "profile", "https://critics.example/celebrity/zoe_park", 429, None, None, None,
         T0 + dt.timedelta(days=1)),
        (8, "profile", "https://critics.example/celebrity/zoe_park", 200, PROFILE, None, None,
         T0 - dt.timedelta(days=1)),
        (9, "profile", "https://critics.example/celebrity/gone", 404, None, None, None, T0),
        (10, "reviews", "https://reviews.example/title/tt5/reviews/", 200, None, None, None, T0),
    ])


def test_listing(pages):
    parsed = ex.parsed_current(pages, "listing")
    assert [(r.link_pos, r.name) for r in ex.actor_names(parsed).orderBy("link_pos").collect()] == \
        [(1, "Zoe & Park"), (2, "Al Reed")]
    assert ex.listing_range(parsed).first().range_end == 1002


def test_profiles(pages):
    parsed = ex.parsed_current(pages, "profile")
    bios = {r.page_id: r for r in ex.actor_bios(parsed).collect()}
    assert set(bios) == {2, 3}
    assert (bios[2].name, bios[2].picture, bios[2].birthday_raw, bios[2].birth_date,
            bios[2].birthplace) == ("Zoe Park", "https://img.example/1.jpg", "Jul 9, 1956",
                                    dt.date(1956, 7, 9), "Oslo, Norway")
    assert bios[3].birth_date is None and bios[3].birthday_raw == "Not Available"
    credits = [tuple(r) for r in ex.credit_rows_of_pages(parsed)
               .orderBy("page_id", "table_kind", "row_pos").drop("url").collect()]
    assert credits == [
        (2, "movie", 1, "91%", "88%", "Harbor", "Ann", "$1.2M", "2001", "Zoe Park"),
        (2, "movie", 2, "50%", "40%", "Dock <2>", "-", "2003", "Zoe Park", None),
        (2, "tv", 1, "100%", "55%", "Harbor", "Guest", "-", "2020", "Zoe Park"),
    ]
    independent = ex.credit_rows_of_pages(parsed, independent_tables=True)
    assert independent.where(F.col("page_id") == 3).count() == 1


def test_search_hits(pages):
    hits = ex.search_hits(ex.parsed_current(pages, "search")).orderBy("hit_rank").collect()
    assert [(h.hit_rank, h.hit_title, h.title_id, h.query_title) for h in hits] == \
        [(1, "Harbor", "tt77", "Harbor"), (2, "No id", None, "Harbor")]


def test_reviews(pages):
    parsed = ex.parsed_current(pages, "reviews")
    rows = ex.reviews_of_pages(parsed).orderBy("review_pos").collect()
    assert [(r.review_pos, r.review_title, r.review_text, r.review_author, r.review_date)
            for r in rows] == [
        (1, "Good", "Line one line two & more", "user1", dt.date(2021, 3, 5)),
        (2, "Meh", "No author here", "user3", dt.date(2021, 3, 6)),
    ]
    assert rows[0].url == "https://reviews.example/title/tt77" and rows[0].movie_name == "Harbor"
    counts = ex.review_field_counts(parsed).first()
    assert (counts.n_titles, counts.n_authors, counts.paired, counts.aligned) == (3, 2, 2, False)
    totals = ex.review_totals(parsed).first()
    assert (totals.advertised, totals.loaded) == (1234, 3)


def test_current_pages_and_rejects(pages):
    current = {r.url: r.page_id for r in ex.current_pages(pages).collect()}
    assert current["https://critics.example/celebrity/zoe_park"] == 2
    rejected = {r.page_id: r.reject_reason for r in
                ex.rejected_pages(pages, ex.parsed_current(pages, "profile")).collect()}
    assert rejected == {7: "failed", 8: "superseded", 9: "not_found", 10: "empty", 4: "incomplete"}


def test_unknown_marked_section_is_a_comment():
    row = page_pass.page_fields({"page_id": 1}, "listing",
                                "<![foo[x]]><div class='desc'><span>1-2 of 2</span></div>")
    assert row["range_text"] == "1-2 of 2" and "parse_error" not in row


def test_parse_error_is_reported(monkeypatch):
    def broken(html):
        raise ValueError("broken page")
    monkeypatch.setattr(page_pass, "parse", broken)
    assert page_pass.page_fields({"page_id": 1}, "listing", "<p>")["parse_error"] == "ValueError: broken page"


def test_film_name_is_searched_in_every_parent():
    row = page_pass.page_fields({"page_id": 1}, "reviews",
                                "<div class='parent'><p>no link</p></div>"
                                "<div class='parent'><h3><a href='/t'>Night Bus</a></h3></div>")
    assert row["movie_name"] == "Night Bus"


def test_round_trip_rendered_pages(spark):
    """Render review pages from rows with Spark, extract them, get the rows back."""
    rows = spark.createDataFrame(
        [(p, i, f"title {p}-{i} &", f"body\nline {i} <b>", f"user{i}", f"{1 + i % 28} May 2020")
         for p in range(3) for i in range(1, 4 + p * 130)],
        "p int, i int, t string, b string, a string, d string")

    def esc(c):
        return F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))

    item = F.concat(F.lit('<div class="review-container"><a class="title">'), esc(F.col("t")),
                    F.lit('</a><span class="display-name-link"><a>'), esc(F.col("a")),
                    F.lit('</a></span><span class="review-date">'), F.col("d"),
                    F.lit('</span><div class="content">'),
                    F.replace(esc(F.col("b")), F.lit("\n"), F.lit("<br/>")), F.lit("</div></div>"))
    html = rows.groupBy("p").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("i", item.alias("h")))), lambda x: x["h"]), "").alias("h"))
    snaps = html.select(
        F.col("p").cast("bigint").alias("page_id"), F.lit("reviews").alias("page_kind"),
        F.concat(F.lit("https://reviews.example/title/tt"), F.col("p"), F.lit("/reviews/")).alias("url"),
        F.lit(200).alias("status"),
        F.concat(F.lit('<div id="main">'), F.col("h"), F.lit("</div>")).alias("html"),
        F.lit(None).cast("string").alias("query_title"), F.lit(None).cast("string").alias("query_cast"),
        F.lit(T0).alias("fetched_at"))
    got = ex.reviews_of_pages(ex.parse_pages(snaps)).select(
        F.col("page_id").cast("int").alias("p"), F.col("review_pos").alias("i"),
        F.col("review_title").alias("t"), F.col("review_text").alias("b"),
        F.col("review_author").alias("a"), F.col("date_raw").alias("d"))
    want = rows.withColumn("b", F.replace("b", F.lit("\n"), F.lit(" ")))
    assert got.count() == want.count() == rows.count()
    assert got.exceptAll(want).count() == 0


SQL_JOBS = ["page_scan", "route_by_status", "title_url", "refetch_outcomes"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql(spark, name):
    assert_same(getattr(jobs, name)(spark, data_dir("sf0.01")), duck("sf0.01"),
                getattr(jobs, name.upper() + "_SQL"))


def test_every_snapshot_is_used_or_rejected(spark):
    base = data_dir("sf0.1")
    snaps = spark.read.parquet(f"{base}/page_snapshots.parquet")
    used = jobs.page_scan(spark, base).select("page_id")
    rejected = jobs.rejected_pages(spark, base).select("page_id")
    incomplete = jobs.rejected_pages(spark, base).where(F.col("reject_reason") == "incomplete")
    assert used.join(rejected, "page_id").count() == incomplete.count()
    assert used.union(rejected).distinct().count() == snaps.count()


def test_large_batches_of_pages_are_handed_back_in_small_ones():
    """A hundred made-up pages in one batch; all come back, in order."""
    rows = [{"page_id": k, "page_kind": "search", "html": "<div><p>x</p></div>"} for k in range(100)]
    names = {*page_pass._PASSED, "html"}
    batch = pa.RecordBatch.from_pylist([{c: r.get(c) for c in names} for r in rows])
    parts = list(page_pass.parse_batches([batch]))
    assert [k for part in parts for k in part.column("page_id").to_pylist()] == list(range(100))
    assert max(part.num_rows for part in parts) <= 32


def test_parsed_page_is_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        root = page_pass.parse("<div><p>x</p></div>")
        assert not any(root in gc.get_referents(n) for n in root.elements())
    finally:
        gc.enable()
