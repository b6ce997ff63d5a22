"""The actor and review crawls on a few small tables with hand-written results.

All pages, names, titles and reviews below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marquee.plans import crawl_jobs, page_jobs
from marquee.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
CRITICS = "https://critics.example/celebrity/"
REVIEWS = "https://reviews.example/title/{}/reviews/?ref_=tt_ql_urv"


def listing(span, *names):
    return f'<div class="desc"><span>{span} of 300,000 names.</span></div>' + "".join(
        f'<h3 class="lister-item-header"><a href="/n">{n}</a></h3>' for n in names)


def profile(name, picture='data-src="https://img.example/p.jpg"'):
    return (f'<h1 class="celebrity-bio__h1">{name}</h1><img class="celebrity-bio__hero-img" {picture}>'
            '<p data-qa="celebrity-bio-bday">Birthday: Jul 9, 1956</p>'
            '<p data-qa="celebrity-bio-birthplace">Birthplace: Oslo</p>'
            '<table data-qa="celebrity-filmography-movies"><tbody><tr><td>91%</td><td>88%</td><td>Harbor</td>'
            '<td>Ann</td><td>$1M</td><td>2001</td></tr></tbody></table>'
            '<table data-qa="celebrity-filmography-tv"><tbody><tr><td>10%</td><td>20%</td><td>Show</td>'
            '<td>Host</td><td>2019</td></tr></tbody></table>')


def search(*title_ids):
    return "".join(f'<div class="lister-item-content"><h3><a href="/title/{t}/">Film</a></h3></div>' for t in title_ids)


def reviews(*bodies, authors=None):
    authors = len(bodies) if authors is None else authors
    return '<div id="main"><div class="parent"><h3><a href="/t">Harbor</a></h3></div>' + "".join(
        f'<div class="review-container"><a class="title">Note {k}</a>'
        + (f'<span class="display-name-link"><a>user{k}</a></span>' if k < authors else "")
        + f'<span class="review-date">5 March 2021</span><div class="content">{body}</div></div>'
        for k, body in enumerate(bodies)) + "</div>"


PAGES = [
    (1, "listing", "https://names.example/1", 200, listing("1-3", "Zoe Park", "Al Reed", "Max Vale"), None, None),
    (2, "listing", "https://names.example/2", 200, listing("4-6", "Bo Lin", "Ann Moe", "AL REED"), None, None),
    (3, "listing", "https://names.example/3", 200, listing("250,001-250,002", "Too Late"), None, None),
    (4, "profile", CRITICS + "zoe_park", 200, profile("Zoe Park"), None, None),
    (5, "profile", CRITICS + "al_reed", 404, None, None, None),
    (6, "profile", CRITICS + "max_vale", 200, profile("Max Vale", picture=""), None, None),
    (7, "profile", CRITICS + "bo_lin", 500, None, None, None),
    (8, "search", "https://reviews.example/s1", 200, search("tt77", "tt5"), "Harbor", "Zoe Park"),
    (9, "search", "https://reviews.example/s2", 200, search(), "Island", "Max Vale"),
    (10, "search", "https://reviews.example/s3", 200, search("tt9"), "Kite", "Ann Moe"),
    (11, "search", "https://reviews.example/s4", 200, search("tt10"), "Moon", "Bo Lin"),
    (12, "reviews", REVIEWS.format("tt77"), 200, reviews("A great trip", "An awful trip", "Lost", authors=2), None, None),
    (13, "reviews", REVIEWS.format("tt10"), 200, reviews(), None, None),
]
# (title, actor): the releases get ids 0 to 4 in the order of their titles.
CREDITS = [("Moon", "Bo Lin"), ("Harbor", "Zoe Park"), ("Harbor", "Al Reed"), ("Island", "Max Vale"),
           ("Kite", "Ann Moe"), ("Dock", "Al Reed")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    tables = {
        "page_snapshots": [(*p, T0) for p in PAGES],
        "credit_rows": [(k, "f.csv", k, "90%", "80%", title, "Part", "$1M", "2001", actor)
                        for k, (title, actor) in enumerate(CREDITS)],
        "lexicon": [("great", Decimal("3.10")), ("awful", Decimal("-2.50"))],
        "modifiers": [("not", "negator")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


MOVIE = ("91%", "88%", "Harbor", "Ann", "$1M", "2001", "Zoe Park")
SHOW = ("10%", "20%", "Show", "Host", "-", "2019", "Zoe Park")
BIO = ("https://img.example/p.jpg", "Zoe Park", "Jul 9, 1956", dt.date(1956, 7, 9), "Oslo")
CAPPED = [(1, 1, "Zoe Park", 3), (1, 2, "Al Reed", 3), (1, 3, "Max Vale", 3),
          (2, 1, "Bo Lin", 6), (2, 2, "Ann Moe", 6), (2, 3, "AL REED", 6)]
SLUGS = ["zoe_park", "al_reed", "max_vale", "bo_lin", "ann_moe", "al_reed"]
FOUND = {"zoe_park": 4, "max_vale": 6}
DAY = dt.date(2021, 3, 5)

EXPECTED = {
    page_jobs.cap_actors: CAPPED,
    page_jobs.build_actor_list: [(k, c[2], s) for k, (c, s) in enumerate(zip(CAPPED, SLUGS), 1)],
    page_jobs.slug_collisions: [("al_reed", 2, 2, 2)],
    page_jobs.match_actor_pages: [(k, s, CRITICS + s, FOUND.get(s)) for k, s in enumerate(SLUGS, 1)],
    page_jobs.build_actor_bios: [(1, *BIO)],
    page_jobs.missing_profiles: [
        (2, "al_reed", CRITICS + "al_reed", "not_found"), (3, "max_vale", CRITICS + "max_vale", "incomplete"),
        (4, "bo_lin", CRITICS + "bo_lin", "failed"), (5, "ann_moe", CRITICS + "ann_moe", "never_fetched"),
        (6, "al_reed", CRITICS + "al_reed", "not_found")],
    page_jobs.build_filmography: [(1, "movie", 1, *MOVIE), (1, "tv", 1, *SHOW)],
    page_jobs.union_credits: [(0, 4, "movie", 1, *MOVIE), (1, 4, "tv", 1, *SHOW)],
    page_jobs.misaligned_review_pages: [(12, REVIEWS.format("tt77"), 3, 3, 2, 3, 1)],
    page_jobs.run_totals: [(13, 11, 1, 1, 11, 7, 1, 2, 2)],
    crawl_jobs.resolve_titles: [(1, "Harbor", "Zoe Park", "tt77"), (3, "Kite", "Ann Moe", "tt9"),
                                (4, "Moon", "Bo Lin", "tt10")],
    crawl_jobs.build_reviews: [
        (1, 12, k + 1, "https://reviews.example/title/tt77", "Harbor", f"Note {k}", text, f"user{k}", DAY)
        for k, text in enumerate(["A great trip", "An awful trip"])],
    crawl_jobs.unresolved_titles: [
        (0, "Dock", "Al Reed", "no_search_page"), (2, "Island", "Max Vale", "no_hit"),
        (3, "Kite", "Ann Moe", "no_reviews_page"), (4, "Moon", "Bo Lin", "no_reviews")],
    crawl_jobs.label_crawled_reviews: [
        (1, 12, 1, "Note 0", "A great trip", "neutral", "positive"),
        (1, 12, 2, "Note 1", "An awful trip", "neutral", "negative")],
    crawl_jobs.titles_with_sentiment: [
        (0, "Dock", "Al Reed", "2001", 0, None), (1, "Harbor", "Zoe Park, Al Reed", "2001", 2, 0.5),
        (2, "Island", "Max Vale", "2001", 0, None), (3, "Kite", "Ann Moe", "2001", 0, None),
        (4, "Moon", "Bo Lin", "2001", 0, None)],
    crawl_jobs.lead_actor_sentiment: [("Zoe Park", 1, 2, 1, 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_the_expected_rows(spark, base, job):
    assert sorted(map(tuple, job(spark, base).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


def test_run_totals_parse_every_page_once(spark, base):
    plan = page_jobs.run_totals(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan  # counted from the stored fields
