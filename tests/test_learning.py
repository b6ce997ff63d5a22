"""Models learned from reviews; all reviews, names and words are made up."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel

from marquee.operators import learning
from marquee.session import fresh_work_path

LABELLED = "src_ord long, url string, review_author string, review_text string, vader_prediction_rtext string"


def made_reviews(titles: int, each: int) -> list[tuple]:
    """Reviews whose label decides half of their words; the rest are noise."""
    rng, rows = random.Random(2), []
    for k in range(titles * each):
        label = rng.choice(learning.CLASSES)
        words = [f"{label}{rng.randint(0, 9)}" if rng.random() < 0.5 else f"noise{rng.randint(0, 99)}" for _ in range(12)]
        rows.append((k, f"u/{k % titles}" + "/reviews/?ref_=x" * (k % 7 == 0), "Ann", " ".join(words), label))
    return rows


def test_second_opinion_ranks_unseen_titles(spark):
    rows = made_reviews(120, 6)
    path = fresh_work_path(spark, "model")
    got = learning.second_opinion(spark.createDataFrame(rows, LABELLED), path).collect()
    titles = {r.title_url for r in got}
    assert 0.1 <= len(titles) / 120 <= 0.3
    assert {r.src_ord: r.label for r in got} == {r[0]: r[4] for r in rows if f"u/{r[0] % 120}" in titles}
    scores = {label: [r.score for r in got if r.label == label] for label in learning.CLASSES}
    pairs = [(p > n) for p in scores["positive"] for n in scores["negative"]]
    assert sum(pairs) >= 0.95 * len(pairs) and all(0 <= r.score <= 1 for r in got)
    texts = spark.createDataFrame([("positive1 positive2",), ("negative1 negative2",), ("positive1 positive2",), ("",)], "review_text string")
    again = [r.score for r in learning.learned_score(PipelineModel.load(path), texts).collect()]
    assert again[0] == again[2] > again[3] > again[1]


def test_nothing_to_learn_from(spark):
    one = spark.createDataFrame(made_reviews(1, 3), LABELLED)
    assert [r.score for r in learning.second_opinion(one, fresh_work_path(spark, "model")).collect()] == [0.5] * 3
    none = spark.createDataFrame([], LABELLED)
    assert learning.second_opinion(none, fresh_work_path(spark, "model")).count() == 0
    assert learning.recommend_titles(none).count() == 0


def test_titles_suggested_by_reviewers_of_like_taste(spark):
    """Two camps like different halves of 20 titles and dislike the other half."""
    rng, rows, seen = random.Random(3), [], {}
    for who in range(60):
        for title in rng.sample(range(20), 12):
            label = "positive" if title % 2 == who % 2 else "negative"
            rows.append((len(rows), f"u/{title}", f"r{who}", "text", label))
            seen.setdefault(f"r{who}", set()).add(f"u/{title}")
    rows += [(len(rows) + k, f"u/{k}", "all", "text", "neutral") for k in range(20)]  # has no title left
    rows += [(9999, "u/1", author, "text", "positive") for author in (None, "NA", "")]
    got = learning.recommend_titles(spark.createDataFrame(rows, LABELLED), k=3, tastes=4).collect()
    by = {}
    for r in sorted(got, key=lambda r: r.position):
        by.setdefault(r.review_author, []).append(r)
    assert set(by) == set(seen)
    assert all([r.position for r in some] == [1, 2, 3] and not seen[who] & {r.title_url for r in some} for who, some in by.items())
    first = [int(some[0].title_url[2:]) % 2 == int(who[1:]) % 2 for who, some in by.items()]
    assert sum(first) >= 0.9 * len(first)
