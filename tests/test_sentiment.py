"""Sentiment rules on a small hand-written lexicon, and the job against SQL."""

from __future__ import annotations

import random
import string
from decimal import Decimal

import pytest

from marquee.operators import reviews as rv
from marquee.operators.sentiment import score_columns
from marquee.plans import review_jobs as jobs
from marquee.sources.tables import SCHEMAS, read_table
from support import assert_same, data_dir, duck, rows_of_spark

# A made-up two-word lexicon with one emoticon, and made-up texts.
CASES = [
    ("good film", 0.4588), ("GOOD film", 0.5766), ("very good film", 0.5095),
    ("good film!!", 0.5550), ("not good", -0.3570), ("good but bad", -0.4588),
    ("the film!!", 0.0), ("", 0.0), ("isn't good", -0.3570), ("good. :)", None),
    ("slightly good", None), ("GOOD", 0.4588), ("good!!!!!!", None),
]


@pytest.fixture()
def lexicon(spark):
    rows = [("good", Decimal("2.00")), ("bad", Decimal("-2.00")), (":)", Decimal("0.01"))]
    return spark.createDataFrame(rows, "token string, valence decimal(4,2)")


@pytest.fixture()
def modifiers(spark):
    return spark.createDataFrame([("very", "booster"), ("not", "negator"), ("slightly", "dampener")],
                                 "token string, kind string")


def scores(spark, lexicon, modifiers, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "k bigint, t string")
    out = score_columns(df, ["k"], {"t": "s"}, lexicon, modifiers).orderBy("k").collect()
    return [r.s for r in out]


def test_rule_cases(spark, lexicon, modifiers):
    got = scores(spark, lexicon, modifiers, [t for t, _ in CASES])
    expect = {
        "slightly good": round(1.707 / (1.707 ** 2 + 15) ** 0.5, 4),
        "good!!!!!!": round((2 + 4 * 0.292) / ((2 + 4 * 0.292) ** 2 + 15) ** 0.5, 4),
        "good. :)": round(2.01 / (2.01 ** 2 + 15) ** 0.5, 4),
    }
    for (text, want), g in zip(CASES, got):
        want = expect.get(text, want)
        assert g == pytest.approx(want, abs=1e-4), text


def test_null_text_gives_null_score(spark, lexicon, modifiers):
    df = spark.createDataFrame([(1, None), (2, "good")], "k bigint, t string")
    out = {r.k: r.s for r in
           score_columns(df, ["k"], {"t": "s"}, lexicon, modifiers).collect()}
    assert out[1] is None and out[2] == pytest.approx(0.4588)


def test_question_marks(spark, lexicon, modifiers):
    two, many = scores(spark, lexicon, modifiers, ["good??", "bad????"])
    assert two == pytest.approx(round(2.36 / (2.36 ** 2 + 15) ** 0.5, 4))
    assert many == pytest.approx(round(-2.96 / (2.96 ** 2 + 15) ** 0.5, 4))


@pytest.mark.parametrize("name", ["sentiment_scores", "label_reviews", "label_agreement",
                                  "title_sentiment_summary", "csv_sink"])
def test_matches_sql(spark, name):
    assert_same(getattr(jobs, name)(spark, data_dir("sf0.01")), duck("sf0.01"),
                getattr(jobs, name.upper() + "_SQL"))


def test_matches_sql_on_odd_rows(spark):
    assert_same(jobs.label_reviews(spark, data_dir("odd")), duck("odd"),
                jobs.LABEL_REVIEWS_SQL)


def test_scoring_runs_no_python(spark):
    df = jobs.sentiment_scores(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


IDIOMS = [("burning tide", "-2.5"), ("burning tide of joy", "3.1"), ("tide of", "1.0"), ("of joy", "-1.0"), ("not bad", "2.0")]


def plain_matches(text: str) -> list[tuple[int, int]]:
    """(start, words) of the phrases of a text, taken from the left, longest first."""
    words, at, found = [w.strip(string.punctuation).lower() for w in text.split()], 0, []
    while at < len(words):
        sizes = [len(p.split()) for p, _ in IDIOMS if words[at:at + len(p.split())] == p.split()]
        found += [(at, max(sizes, default=0))] * bool(sizes)
        at += max(sizes, default=1)
    return found


def test_phrases_score_like_one_word_of_their_valence(spark):
    """Writing each phrase as one word that the lexicon has gives the same score."""
    base, rng = data_dir("sf0.001"), random.Random(3)
    lexicon, modifiers = read_table(spark, base, "lexicon"), read_table(spark, base, "modifiers")
    valence = {p: Decimal(v) for p, v in IDIOMS}
    idioms = spark.createDataFrame([(p, valence[p]) for p in valence], "phrase string, valence decimal(4,2)")
    longer = lexicon.union(spark.createDataFrame([(p.replace(" ", "_"), v) for p, v in valence.items()], lexicon.schema))
    parts = ["burning", "Tide,", "of", "joy!", "not", "(bad)", "but", "a", "very", "great", "BURNING", "TIDE", "  "]
    rows = []
    for k in range(200):
        text = " ".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        tokens = text.split()
        for start, size in reversed(plain_matches(text)):
            name = "_".join(w.strip(string.punctuation) for w in tokens[start:start + size])
            upper = all(w.strip(string.punctuation).isupper() for w in tokens[start:start + size])
            marks = "".join(c for w in tokens[start:start + size] for c in w if c in "!?")
            tokens[start:start + size] = [(name if upper else name.lower()) + marks]
        rows.append((k, text, " ".join(tokens)))
    texts = spark.createDataFrame(rows, "k long, text string, joined string")
    whole = score_columns(texts, ["k"], {"text": "score"}, lexicon, modifiers, idioms).select("k", "score")
    joined = score_columns(texts, ["k"], {"joined": "score"}, longer, modifiers).select("k", "score")
    assert rows_of_spark(whole) == rows_of_spark(joined)


def test_idiom_effect_lists_reviews_with_phrases(spark):
    reviews = [(1, "f", "u", "m", "Fine", "a burning tide", "ann", "2020-01-01"), (2, "f", "u", "m", "Fine", "burning a tide", "ann", "2020-01-01")]
    lexicon = spark.createDataFrame([("burning", Decimal("2.0"))], "token string, valence decimal(4,2)")
    idioms = spark.createDataFrame([("burning tide", Decimal("-2.5"))], "phrase string, valence decimal(4,2)")
    got = rv.idiom_effect(spark.createDataFrame(reviews, SCHEMAS["review_rows"]), lexicon,
                          spark.createDataFrame([], SCHEMAS["modifiers"]), idioms).collect()
    assert [tuple(r) for r in got] == [(1, 0.0, 0.4588, 0.0, -0.5423, True)]
