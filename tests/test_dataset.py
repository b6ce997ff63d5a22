"""Publishing, saved pages and crawl plans on small literal inputs; all names and pages are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marquee.functions import html as page_pass
from marquee.operators import credits as cr
from marquee.operators import extract as ex
from marquee.plans import crawl_jobs, credit_jobs, dataset_jobs, page_jobs
from marquee.sources.pages import as_snapshots, read_saved_pages
from marquee.sources.publish import manifest, publish_tables, read_published
from marquee.sources.tables import SCHEMAS, read_table
from support import assert_same, data_dir, duck


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_saved_files_survive_byte_for_byte(spark):
    listing = '<h3 class="lister-item-header"><a> Ann Lee </a></h3>'
    texts = {("listing", 1): "﻿" + listing + "\r\n", ("listing", 2): "", ("reviews", 3): " é\r\r\n\n ", ("search", 4): "x", ("search", 5): "x"}
    root = folder()
    for (kind, page_id), text in texts.items():
        os.makedirs(f"{root}/{kind}", exist_ok=True)
        with open(f"{root}/{kind}/{page_id}.html", "wb") as file:
            file.write(text.encode())
    pages = read_saved_pages(spark, root)
    assert {(r.page_kind, r.page_id): r.html for r in pages.collect()} == texts
    names = ex.actor_names(ex.parse_pages(as_snapshots(pages))).collect()
    assert [(r.page_id, r.name) for r in names] == [(1, "Ann Lee")]


def test_small_saved_files_are_shared_out_among_tasks(spark):
    root = folder()
    os.makedirs(f"{root}/search")
    for page_id in range(40):
        with open(f"{root}/search/{page_id}.html", "wb") as file:
            file.write(b"a\xffb" * page_id)  # made-up bytes that are no UTF-8
    pages = read_saved_pages(spark, root)
    assert pages.select(F.spark_partition_id()).distinct().count() >= 4
    assert {r.page_id: r.html for r in pages.collect()} == {k: "a\ufffdb" * k for k in range(40)}


def test_second_publication_replaces_tables_whole(spark):
    out, schema = folder(), "k bigint, v string"
    rows = spark.createDataFrame([(1, "a\nb, \"c\""), (2, None)], schema)
    first = publish_tables(spark, out, {"t": rows, "none": rows.limit(0)}).collect()
    assert [(r.table_name, r.rows) for r in first] == [("t", 2), ("none", 0)]
    publish_tables(spark, out, {"t": rows.where("k = 1")})
    assert {r.table_name: r.rows for r in manifest(spark, out).collect()} == {"t": 1, "none": 0}
    assert [tuple(r) for r in read_published(spark, out, "t", rows.schema).collect()] == [(1, "a\nb, \"c\"")]
    with pytest.raises(LookupError):
        read_published(spark, out, "other", rows.schema)


def test_whole_dataset_is_published(spark):
    out, base = folder(), data_dir("sf0.01")
    counts = [{r.table_name: r.rows for r in dataset_jobs.publish_dataset(spark, base, out).collect()} for _ in range(2)]
    assert counts[0] == counts[1] and list(counts[0]) == ["actors", "actor_bios", "credits", "titles", "reviews", "labelled_reviews"]
    assert counts[0]["titles"] == credit_jobs.build_titles(spark, base).count()
    assert counts[0]["credits"] == page_jobs.build_filmography(spark, base).count() > 0
    titles = read_published(spark, out, "titles", cr.build_titles(read_table(spark, base, "credit_rows")).schema)
    assert_same(titles.fillna(""), duck("sf0.01"), credit_jobs.BUILD_TITLES_SQL)


@pytest.mark.parametrize("job", [page_jobs.build_actor_list, page_jobs.union_credits, page_jobs.build_filmography,
                                 dataset_jobs.publish_dataset])
def test_every_page_is_parsed_once(spark, monkeypatch, job):
    log = f"{folder()}/pages"

    def counted(batches, parse=page_pass.parse_batches):
        for batch in parse(batches):
            with open(log, "a") as file:
                file.writelines(f"{page_id}\n" for page_id in batch.column("page_id").to_pylist())
            yield batch
    monkeypatch.setattr(ex.page_pass, "parse_batches", counted)
    job(spark, data_dir("sf0.01")).count()
    with open(log) as file:
        pages = file.read().split()
    assert pages and len(pages) == len(set(pages))


def test_validated_tables_keep_their_columns(spark):
    out, credits = folder(), read_table(spark, data_dir("sf0.01"), "credit_rows")
    flags = credit_jobs.validate_credit_rows(spark, data_dir("sf0.01"), out)
    clean, rest = (spark.read.parquet(f"{out}/{t}") for t in ("clean", "quarantine"))
    assert clean.columns == credits.columns and rest.columns == [*credits.columns, "reason"]
    assert clean.unionByName(rest.drop("reason")).exceptAll(credits).isEmpty() and clean.count() == flags.where("valid").count()


def test_releases_of_one_film(spark):
    rows = [(0, " The  Sea", "2001"), (1, "the sea", "2001, 2003"), (2, "The Sea", None), (3, "THE SEA ", "soon"),
            (4, "", "2001"), (5, " ", "2001"), (6, "The Séa", "2001")]
    titles = spark.createDataFrame(rows, "id long, title string, year string")
    got = {r.id: (r.film_id, r.releases) for r in cr.link_releases(titles).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (2, 2), 3: (2, 2), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
    by_name = cr.link_releases(titles, [cr.name_key(F.col("title"))]).where("id = 3").first()
    assert (by_name.film_id, by_name.releases) == (0, 4)


def pages_of(spark, rows):
    """Snapshots (page_id, kind, url, html, query title, query cast)."""
    full = [(i, kind, url, 200, html, title, cast, datetime(2026, 1, 1)) for i, kind, url, html, title, cast in rows]
    return ex.parse_pages(spark.createDataFrame(full, SCHEMAS["page_snapshots"]))


def test_next_step_of_the_review_crawl(spark):
    hit = '<div class="lister-item-content"><h3><a href="/title/tt{}/">x</a></h3></div>'
    page = '<div class="header"><span>{}</span></div><div id="main">' + '<div class="review-container"></div>' * 3 + "</div>"
    short = page.replace('<div class="review-container"></div>', "", 1)
    url = "https://reviews.example/title/tt{}/reviews/"
    rows = [(10 + k, "search", f"s{k}", hit.format(k) if k != 1 else "", f"t{k}", "Ann") for k in range(1, 7)]
    rows += [(23, "reviews", url.format(3), page.format("4 Reviews"), None, None), (24, "reviews", url.format(4), page.format("3 Reviews"), None, None),
             (25, "reviews", url.format(5), page.format(""), None, None), (26, "reviews", url.format(4) + "?b", short.format("9 Reviews"), None, None)]
    work = spark.createDataFrame([(k, f"t{k}", "Ann") for k in (1, 2, 3, 4, 5)] + [(6, "t6", "ann")], "id long, title string, lead_cast string")
    plan = crawl_jobs.crawl_plan(work, pages_of(spark, rows))
    assert {r.id: (r.title_id, r.action, r.loaded, r.advertised) for r in plan.collect()} == {
        1: (None, "skip", None, None), 2: ("tt2", "fetch", None, None), 3: ("tt3", "load_more", 3, 4), 4: ("tt4", "done", 3, 3),
        5: ("tt5", "done", 3, None), 6: (None, "search", None, None)}
    assert {r.action for r in crawl_jobs.crawl_plan(work, pages_of(spark, rows), cap=3).where("id = 3").collect()} == {"done"}


PROFILE = ('<h1 class="celebrity-bio__h1">Ann</h1><img class="celebrity-bio__hero-img" data-src="p">'
           '<p data-qa="celebrity-bio-bday">b</p><p data-qa="celebrity-bio-birthplace">c</p>')


def test_profile_pages_are_fetched_again_when_too_old(spark):
    now = datetime(2026, 6, 1)
    old = [(1, 60 * 86400, 200, PROFILE), (2, 60 * 86400 + 1, 200, PROFILE), (3, 5, 404, None), (4, 5, 503, None), (5, 5, 200, "<p>")]
    snaps = spark.createDataFrame([(k, "profile", f"https://critics.example/celebrity/a{k}", status, html, None, None, now - timedelta(seconds=age))
                                   for k, age, status, html in old], SCHEMAS["page_snapshots"])
    actors = spark.createDataFrame([(k, f"a{k}") for k in range(1, 7)] + [(7, "a2")], "rank long, slug string")
    matched, parsed = page_jobs.match_pages_of(actors, snaps), ex.parsed_current(snaps, "profile")
    plan = {r["rank"]: (r.reason, r.refetch) for r in page_jobs.refetch_plan(matched, snaps, parsed, 60, now).collect()}
    assert plan == {1: ("fresh", False), 2: ("stale", True), 3: ("not_found", False), 4: ("failed", True), 5: ("incomplete", True),
                    6: ("never_fetched", True), 7: ("stale", True)}
    later = page_jobs.refetch_plan(matched, snaps, parsed, 61, now).where("refetch").collect()
    assert {r["rank"] for r in later} == {4, 5, 6}


def test_releases_of_one_title_share_its_reviews(spark):
    resolved = spark.createDataFrame([(1, "A", "Ann", "tt1"), (2, "A", "Bob", "tt1"), (3, "B", "Ann", "tt12")], "id long, title string, lead_cast string, title_id string")
    titles = spark.createDataFrame([(1, "91%", "-"), (2, "1000%", "5%"), (3, "7%", "7%")], "id long, tomatometer string, audience_score string")
    url = "https://reviews.example/title/tt1"
    labelled = spark.createDataFrame([(url, "positive"), (url + "/reviews/", "negative"), (url, "neutral"), (url + "9", "positive")],
                                     "url string, vader_prediction_rtext string")
    got = crawl_jobs.critics_and_reviewers(resolved, titles, labelled).collect()
    assert sorted(tuple(r) for r in got) == [(1, "A", "tt1", 91, None, 3, 1 / 3), (2, "A", "tt1", None, 5, 3, 1 / 3)]


def test_careers_ignore_shifted_rows(spark):
    bios = spark.createDataFrame([(1, "Ann", date(1960, 1, 2)), (2, "Bob", None)], "rank long, name string, birth_date date")
    credits = spark.createDataFrame([(1, "90%", "A", "2019-2022", "Ann"), (1, "80%", "A", "99, 20011, 1999", "Ann"), (1, "", "B", "x", "Ann"),
                                     (1, "1%", "C", "1900", None)], "rank long, tomatometer string, title string, year string, cast_name string")
    got = {r["rank"]: tuple(r)[2:] for r in page_jobs.careers_of(bios, credits).collect()}
    assert got == {1: (date(1960, 1, 2), 4, 2, 1999, 2022, 2, 85.0), 2: (None, 0, 0, None, None, 0, None)}
