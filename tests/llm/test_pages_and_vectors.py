"""Archives, URL rules and vectors on small made-up rows."""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import jobs, near_vectors, url_rules, warc
from marquee.session import fresh_work_path

PAGES = "page_id long, url string, html string"
ROWS = [(1, "http://a.example", None), (2, "u\nv", ""), (3, "c", "x" * 100_000), (4, None, "x" * 100_000), (5, "d", "é")]


def test_archive_round_trip_and_filters(spark):
    got = {r.page_id: r for r in warc.archived_pages(spark, spark.createDataFrame(ROWS, PAGES)).collect()}
    for page, _, html in ROWS:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), warc.sha1_32(data))
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    path = fresh_work_path(spark, "archive")
    warc.write_pages(spark, spark.createDataFrame(ROWS, PAGES), path)
    records = warc.read_warc(spark, path).where("record_type = 'response'")
    assert "Filter (" not in records._jdf.queryExecution().executedPlan().toString()
    assert sorted(bytes(r.payload) for r in records.collect()) == sorted([b"", b"x" * 100_000, "é".encode()])
    assert warc.archived_pages(spark, spark.createDataFrame([], PAGES)).count() == 0


def test_rules_follow_aliases_and_allow_wins(spark):
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("ok.bad.example", "/x", "allow")],
                                  "host string, path string, verdict string")
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://BAD.example/a", None), (2, "http://b.example/", link.format("http://bad.example/q")),
            (3, "http://ok.bad.example/xy", ""), (4, "http://c.example/", link.format("http://bad.example/r")),
            (5, None, None), (6, "no scheme", "x"), (7, "http://d.example", None)]
    moved = spark.createDataFrame([("http://c.example/", "http://ok.bad.example/xy")], "url string, other string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(spark, spark.createDataFrame(rows, PAGES), rules, moved).collect()}
    assert got == {1: ("bad.example/", "block"), 2: (None, "block"), 3: ("ok.bad.example/x", "allow"), 4: (None, "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_pages_without_links_are_judged_by_their_own_rule(spark, tmp_path):
    hosts = [("http://a.example.com/en/x", "block"), ("http://www.example.com/en/x", "allow"), ("https://b.net/es/1", "block"),
             ("https://b.net/en/1", "allow"), ("https://c.org/fr/", "allow")]
    rows = [(k, url, "<p>text</p>") for k, (url, _) in enumerate(hosts)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.judged_urls(spark, str(tmp_path)).collect()
    assert {r.page_id: r.verdict for r in got} == {k: verdict for k, (_, verdict) in enumerate(hosts)}


def test_relative_and_escaped_links_make_aliases(spark):
    rules = spark.createDataFrame([("bad.example", "/x", "block")], "host string, path string, verdict string")
    link, move = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [(1, "http://bad.example/x?a=1&b=2", ""), (2, "http://bad.example/old/p", link.format("/x?a=1&amp;b=2")),
            (3, "http://bad.example/old/q", move.format("../x?a=1&#38;b=2")), (4, "http://bad.example/r", link.format("y")),
            (5, "http://c.example/", '<base href="//bad.example/x/">' + link.format("z")), (6, "http://c.example/s", link.format("#top"))]
    got = url_rules.judge_urls(spark, spark.createDataFrame(rows, PAGES), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 2, 3, 5}


def test_addresses_resolve_like_the_standard_library(spark):
    bases = ["http://a.example/b/c/d;p?q=1#f", "https://a.example", "http://a.example/b/"]
    links = ["g", "./g/.", "../g", "../../../g", "/g/../h?x=../y", "//h.example/g", "?y=1&amp;z", "g#s/../x", "http://h.example/k", "..",
             "mailto:x", "/&eacute;&#233;&#xE9;&#x1F600;&copy=1&lt", "/a&b&nosuch;&#0000038;"]
    rows = [(b, x) for b in bases for x in links]
    got = spark.createDataFrame(rows, "base string, link string").select(
        "base", "link", url_rules.resolved(F.col("base"), url_rules.unescaped(F.col("link"))).alias("url")).collect()
    plain = lambda x: unescape(x.replace("&copy=", "&amp;copy="))  # in attributes "&copy=" is no reference
    assert {(r.base, r.link): r.url for r in got} == {(b, x): urljoin(b, plain(x)) for b, x in rows}


def test_links_at_the_limit_are_found():
    """Pairs with a cosine of exactly 0.95 share a bucket that is the own one of either."""
    rng = np.random.default_rng(5)
    for width in (16, 64, 384):
        a, b = rng.normal(size=(2, 500, width))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.95 * a + (1 - 0.95 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
        one, two = near_vectors.buckets(a), near_vectors.buckets(b)
        assert ((one[:, :, :1] == two) | (two[:, :, :1] == one)).any(axis=(1, 2)).mean() >= 0.99


def test_links_of_split_buckets_count_once(spark, monkeypatch):
    """Bucket blocks and compare groups of a few rows give the counts of whole ones."""
    rng = np.random.default_rng(6)
    x = np.concatenate([centre + rng.normal(scale=0.1, size=(60, 16)) for centre in rng.normal(size=(4, 16))]).astype(np.float32)
    x[200:210] = x[0]
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = {k: int(v) - 1 for k, v in enumerate((unit @ unit.T >= 0.95).sum(axis=1))}
    rows = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "vec_id long, embedding array<float>")
    monkeypatch.setattr(near_vectors, "BLOCK", 7)
    monkeypatch.setattr(near_vectors, "GROUP", 500)
    assert {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark, rows).collect()} == want


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 32))
    x[100:200] = x[:100] + rng.normal(scale=0.2, size=(100, 32))
    x[200:240] = x[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    rows += [(300, None), (301, []), (302, [0.0] * 32), (303, [float("nan")] * 32), (304, [None] * 32), (None, [1.0])]
    got = near_vectors.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: r.n_links for r in got}
    found = sum(links[k] for k in range(300))
    assert len(got) == 306 and all(links[k] <= want[k] for k in range(300)) and found >= 0.98 * want.sum()
    assert all(links[k] == 0 for k in range(300, 305))
    group = list(range(300))
    for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    same = [r for r in got if r.vec_id is not None and r.vec_id < 300 and r.component_id == group[r.vec_id]]
    assert len(same) >= 0.98 * 300 and all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)
