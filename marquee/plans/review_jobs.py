"""Jobs over the exported review rows: cleaning, sentiment, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators import learning
from marquee.operators import reviews as ops
from marquee.operators.sentiment import score_columns
from marquee.plans import sqltext as q
from marquee.session import fresh_work_path, stored
from marquee.sources import csv as csvio
from marquee.sources.tables import REVIEW_FIELDS, read_table

# Header of the labelled-review CSV file, in column order.
LABELLED_CSV_HEADER = ("url", "movieName", "review_title", "review_text", "review_author",
                       "review_date", "vader_prediction_rtitle", "vader_prediction_rtext")


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_rows")


def _lexicon(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "lexicon"), read_table(spark, base_dir, "modifiers")


def labelled_reviews(spark: SparkSession, base_dir: str, expand: bool = False, idioms: bool = False) -> DataFrame:
    """Labelled reviews as a DataFrame (no files written)."""
    phrases = read_table(spark, base_dir, "idioms") if idioms else None
    return ops.label_reviews(_reviews(spark, base_dir), *_lexicon(spark, base_dir), expand, phrases)


def write_labelled_csv(labelled: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed CSV without index, under the export's column names."""
    out = labelled.select(*[F.col(c).alias(h) for c, h in zip(
        (*REVIEW_FIELDS, "vader_prediction_rtitle", "vader_prediction_rtext"),
        LABELLED_CSV_HEADER)])
    csvio.write_csv(out, path, mode)


def label_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  expand: bool = False, idioms: bool = False) -> DataFrame:
    """Clean and label exported reviews; store a table and a headed CSV in `out_dir`.

    With `expand`, contracted negations are written out before scoring; with
    `idioms`, the phrases of that table are scored as a whole.
    """
    out = out_dir or fresh_work_path(spark, "labelled_reviews")
    labelled_reviews(spark, base_dir, expand, idioms).write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_labelled_csv(stored, f"{out}/csv")
    return stored


def negation_effect(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How writing out contracted negations changes review scores.

    All reviews, labelled by their expanded texts, are stored as headed CSV in `out_dir`.
    """
    out = out_dir or fresh_work_path(spark, "expanded_reviews")
    expanded = stored(ops.expanded_scores(_reviews(spark, base_dir), *_lexicon(spark, base_dir)), "expanded-scores")
    write_labelled_csv(expanded.withColumns({
        label: tx.polarity_label(F.col(score)) for label, score in
        (("vader_prediction_rtitle", "title_score_expanded"), ("vader_prediction_rtext", "text_score_expanded"))}), out)
    return ops.negation_effect(expanded, *_lexicon(spark, base_dir))


def title_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words by which each title's reviews differ most from those of other titles."""
    return ops.title_keywords(labelled_reviews(spark, base_dir))


def learn_review_sentiment(spark: SparkSession, base_dir: str, model_path: str | None = None, held_out: float = 0.2) -> DataFrame:
    """Score the reviews of held-out titles by a model learned from the others, saved to `model_path`."""
    path = model_path or fresh_work_path(spark, "sentiment_model")
    return learning.second_opinion(labelled_reviews(spark, base_dir), path, held_out)


def recommend_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten titles for each reviewer that they have not reviewed, learned from all reviewers' judgements."""
    body = {"review_text": ops.LABEL_COLUMNS["review_text"]}
    return learning.recommend_titles(ops.label_reviews(_reviews(spark, base_dir), *_lexicon(spark, base_dir), columns=body))


def idiom_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How scoring set phrases as a whole changes the scores of the reviews that hold any."""
    return ops.idiom_effect(_reviews(spark, base_dir), *_lexicon(spark, base_dir), read_table(spark, base_dir, "idioms"))


def lexicon_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of review bodies that the lexicon lacks, by how often reviews of each label use them."""
    return ops.lexicon_gaps(_reviews(spark, base_dir), *_lexicon(spark, base_dir))


def review_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each title's reviews, over all editions, that an English lexicon cannot score."""
    return ops.language_mix(_reviews(spark, base_dir).unionByName(read_table(spark, base_dir, "world_review_rows")))


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reviews written as headed CSV and read back as text.

    The target is a folder this call creates, so replacing it removes nothing
    that existed before.
    """
    path = fresh_work_path(spark, "labelled_csv")
    write_labelled_csv(labelled_reviews(spark, base_dir), path, mode="overwrite")
    schema = ", ".join(f"`{h}` string" for h in LABELLED_CSV_HEADER)
    back = spark.read.schema(schema).options(header="true", quote='"', escape='"',
                                             multiLine="true").csv(path)
    return back.select(*[F.coalesce(F.col(h), F.lit("")).alias(h) for h in LABELLED_CSV_HEADER])


def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = _reviews(spark, base_dir).select("src_ord", "review_title", "review_text")
    scored = score_columns(reviews, ["src_ord"], {"review_title": "title_score",
                                                  "review_text": "text_score"},
                           *_lexicon(spark, base_dir))
    return scored.select("src_ord", "title_score", "text_score")


def polarity_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of a stand-in score derived from src_ord (threshold check)."""
    score = ops.stand_in_score(F.col("src_ord"))
    return _reviews(spark, base_dir).select(
        "src_ord", score.alias("score"), tx.polarity_label(score).alias("label"))


POLARITY_LABEL_SQL = """
SELECT src_ord, score, CASE WHEN score >= 0.05 THEN 'positive'
  WHEN score <= -0.05 THEN 'negative' ELSE 'neutral' END AS label
FROM (SELECT src_ord, ((src_ord % 2001) - 1000)::DOUBLE / 10000 AS score FROM review_rows)"""


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.drop_incomplete(_reviews(spark, base_dir)).select("src_ord", *REVIEW_FIELDS)


COMPLETE_REVIEWS = ("SELECT src_ord, " + ", ".join(REVIEW_FIELDS) + " FROM review_rows WHERE "
                    + " AND ".join(f"NOT {q.missing(c)}" for c in REVIEW_FIELDS))
DROP_INCOMPLETE_SQL = COMPLETE_REVIEWS


def flatten_newlines(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _reviews(spark, base_dir)
    return r.select("src_ord", tx.flatten_newlines(F.col("review_title")).alias("review_title"),
                    tx.flatten_newlines(F.col("review_text")).alias("review_text"))


FLATTEN_NEWLINES_SQL = """
SELECT src_ord, replace(review_title, chr(10), ' ') AS review_title,
       replace(review_text, chr(10), ' ') AS review_text FROM review_rows"""


def strip_vote_footer(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _reviews(spark, base_dir)
    return r.select("src_ord", tx.strip_vote_footer(F.col("review_title")).alias("review_title"),
                    tx.strip_vote_footer(F.col("review_text")).alias("review_text"))


# RE2 form of the footer: RE2 has an ASCII \d, so Unicode digits are written \p{Nd}.
FOOTER_RE2 = (r"\p{Nd}+ out of \p{Nd}+ found this helpful[^\n] Was this review helpful\? "
              r"Sign in to vote[^\n] Permalink")
STRIP_VOTE_FOOTER_SQL = f"""
SELECT src_ord, regexp_replace(review_title, '{FOOTER_RE2}', ' ', 'g') AS review_title,
       regexp_replace(review_text, '{FOOTER_RE2}', ' ', 'g') AS review_text FROM review_rows"""


def expand_negations(spark: SparkSession, base_dir: str, expand: bool = False) -> DataFrame:
    r = _reviews(spark, base_dir)
    if not expand:
        return r.select("src_ord", "review_title", "review_text")
    return r.select("src_ord", tx.expand_negations(F.col("review_title")).alias("review_title"),
                    tx.expand_negations(F.col("review_text")).alias("review_text"))


EXPAND_NEGATIONS_SQL = "SELECT src_ord, review_title, review_text FROM review_rows"


def cap_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.cap_reviews(_reviews(spark, base_dir)).select("src_ord", *REVIEW_FIELDS)


CAP_REVIEWS_SQL = ("SELECT src_ord, " + ", ".join(REVIEW_FIELDS) + " FROM review_rows "
                   "QUALIFY row_number() OVER (PARTITION BY url ORDER BY src_ord) <= 250")


def dedup_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """First copy of each repeated review with its copy count; kept rows stored."""
    out = fresh_work_path(spark, "deduped_reviews")
    ops.first_copies(_reviews(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out).select("src_ord", "copies")


DEDUP_REVIEWS_SQL = ("SELECT min(src_ord) AS src_ord, count(*) AS copies FROM review_rows GROUP BY "
                     + ", ".join(REVIEW_FIELDS))


def top_reviewed_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_reviewed_titles(_reviews(spark, base_dir))


TOP_REVIEWED_TITLES_SQL = """
SELECT (row_number() OVER (ORDER BY reviews DESC, title_url))::INT AS rank, title_url, reviews
FROM (SELECT CASE WHEN strpos(url, '/reviews/') > 0 THEN url[:strpos(url, '/reviews/') - 1]
                  ELSE url END AS title_url, count(*) AS reviews
      FROM review_rows GROUP BY 1)
ORDER BY reviews DESC, title_url LIMIT 10"""


def approx_distinct_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_distinct_reviewers(_reviews(spark, base_dir))


def approx_review_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_review_lengths(_reviews(spark, base_dir))


def title_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.title_sentiment_summary(labelled_reviews(spark, base_dir))


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.label_agreement(labelled_reviews(spark, base_dir))


# --- DuckDB statements of the sentiment results --------------------------------

# Unicode white space spelled out for RE2, whose \s is ASCII only.
_RE2_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
           r"\x{202f}\x{205f}\x{3000}]+")
_RE2_EDGE_PUNCT = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"


def hit_sums_sql(texts: str) -> str:
    """Per (k, field) hit sums for a relation `texts` of (k, field, text)."""
    lag_cols = ", ".join(
        [f"coalesce(lag(deg, {d}) OVER w, 0) AS d{d}" for d in (1, 2, 3)]
        + [f"coalesce(lag(neg, {d}) OVER w, false) AS n{d}" for d in (1, 2, 3)])
    return f"""
WITH tx AS ({texts}),
sp AS (SELECT k, field, string_split_regex(text, '{_RE2_WS}') AS l FROM tx),
rw AS (SELECT k, field, unnest(l) AS raw, unnest(range(1, len(l) + 1)) AS pos FROM sp),
tk AS (SELECT rw.k, rw.field, rw.pos,
              CASE WHEN lr.token IS NOT NULL THEN rw.raw
                   ELSE regexp_replace(rw.raw, '{_RE2_EDGE_PUNCT}', '', 'g') END AS tok
       FROM rw LEFT JOIN lexicon lr ON lower(rw.raw) = lr.token WHERE rw.raw <> ''),
tl AS (SELECT tk.k, tk.field, tk.pos, tk.tok, lower(tk.tok) AS low,
              lx.valence AS v, coalesce(m.kind, '') AS kind
       FROM tk LEFT JOIN lexicon lx ON lower(tk.tok) = lx.token
               LEFT JOIN modifiers m ON lower(tk.tok) = m.token
       WHERE length(tk.tok) >= 2),
fl AS (SELECT k, field, pos, low, v, (tok = upper(tok) AND tok <> low) AS caps,
              (kind = 'negator' OR suffix(low, 'n''t')) AS neg,
              CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END AS deg
       FROM tl),
cx AS (SELECT *, {lag_cols},
              bool_or(NOT caps) OVER (PARTITION BY k, field) AS mixed,
              min(CASE WHEN low = 'but' THEN pos END) OVER (PARTITION BY k, field) AS but_pos
       FROM fl WINDOW w AS (PARTITION BY k, field ORDER BY pos))
SELECT k, field, sum(
    ((v + CASE WHEN v > 0 THEN 1 ELSE -1 END
         * (CASE WHEN caps AND mixed THEN 0.733 ELSE 0.000 END
            + d1 * 0.29300 + d2 * 0.27835 + d3 * 0.26370))
    * CASE n1::INT + n2::INT + n3::INT WHEN 0 THEN 1.000000 WHEN 1 THEN -0.740000
                                       WHEN 2 THEN 0.547600 ELSE -0.405224 END
    * CASE WHEN but_pos IS NULL THEN 1.0 WHEN pos < but_pos THEN 0.5
           WHEN pos > but_pos THEN 1.5 ELSE 1.0 END)::DECIMAL(38, 12)) AS hit_sum
FROM cx WHERE v IS NOT NULL GROUP BY k, field"""


def compound_sql(total: str, text: str) -> str:
    bangs = f"least(length({text}) - length(replace({text}, '!', '')), 4) * 0.292"
    qs = f"(length({text}) - length(replace({text}, '?', '')))"
    boost = f"({bangs} + CASE WHEN {qs} > 3 THEN 0.96 WHEN {qs} > 1 THEN {qs} * 0.18 ELSE 0 END)"
    s = f"coalesce({total}, 0)::DOUBLE"
    adj = f"(CASE WHEN {s} > 0 THEN {s} + {boost} WHEN {s} < 0 THEN {s} - {boost} ELSE 0 END)"
    return f"CASE WHEN {text} IS NULL THEN NULL ELSE round({adj} / sqrt({adj} * {adj} + 15), 4) END"


def label_sql(score: str) -> str:
    return (f"CASE WHEN {score} >= 0.05 THEN 'positive' WHEN {score} <= -0.05 THEN 'negative' "
            "ELSE 'neutral' END")


def scored_sql(source: str, key: str, title: str, text: str) -> str:
    """`source` rows with title_score and text_score columns added."""
    texts = (f"SELECT {key} AS k, 'title' AS field, {title} AS text FROM ({source}) "
             f"WHERE {title} IS NOT NULL UNION ALL "
             f"SELECT {key} AS k, 'text' AS field, {text} AS text FROM ({source}) "
             f"WHERE {text} IS NOT NULL")
    return f"""
SELECT s.*, {compound_sql('ht.hit_sum', f's.{title}')} AS title_score,
       {compound_sql('hx.hit_sum', f's.{text}')} AS text_score
FROM ({source}) s
LEFT JOIN ({hit_sums_sql(texts)}) ht ON ht.k = s.{key} AND ht.field = 'title'
LEFT JOIN ({hit_sums_sql(texts)}) hx ON hx.k = s.{key} AND hx.field = 'text'"""


SENTIMENT_SCORES_SQL = (
    "SELECT src_ord, title_score, text_score FROM ("
    + scored_sql("SELECT src_ord, review_title, review_text FROM review_rows",
                 "src_ord", "review_title", "review_text") + ")")

CLEANED_REVIEWS = (
    "SELECT src_ord, url, movie_name, "
    f"regexp_replace(review_title, '{FOOTER_RE2}', ' ', 'g') AS review_title, "
    f"regexp_replace(review_text, '{FOOTER_RE2}', ' ', 'g') AS review_text, "
    f"review_author, review_date FROM ({COMPLETE_REVIEWS})")

LABEL_REVIEWS_SQL = (
    "SELECT src_ord, url, movie_name, review_title, review_text, review_author, review_date, "
    f"{label_sql('title_score')} AS vader_prediction_rtitle, "
    f"{label_sql('text_score')} AS vader_prediction_rtext FROM ("
    + scored_sql(CLEANED_REVIEWS, "src_ord", "review_title", "review_text") + ")")

CSV_SINK_SQL = ("SELECT url, movie_name AS movieName, review_title, review_text, review_author, "
                "review_date, vader_prediction_rtitle, vader_prediction_rtext "
                f"FROM ({LABEL_REVIEWS_SQL})")

TITLE_SENTIMENT_SUMMARY_SQL = f"""
SELECT url, count(*) AS reviews,
       count(*) FILTER (WHERE vader_prediction_rtext = 'positive') AS positive,
       count(*) FILTER (WHERE vader_prediction_rtext = 'neutral') AS neutral,
       count(*) FILTER (WHERE vader_prediction_rtext = 'negative') AS negative,
       count(*) FILTER (WHERE vader_prediction_rtitle = 'positive') AS title_positive
FROM ({LABEL_REVIEWS_SQL}) GROUP BY url"""

LABEL_AGREEMENT_SQL = f"""
SELECT vader_prediction_rtitle AS title_label, vader_prediction_rtext AS text_label,
       count(*) AS reviews
FROM ({LABEL_REVIEWS_SQL}) GROUP BY 1, 2"""


def review_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported reviews per title url and month: how reviewing spreads over time."""
    return ops.review_months(_reviews(spark, base_dir))


REVIEW_MONTHS_SQL = """
SELECT CASE WHEN strpos(url, '/reviews/') > 0 THEN url[:strpos(url, '/reviews/') - 1]
            ELSE url END AS title_url,
       CAST(date_trunc('month', try_strptime(review_date, '%Y-%m-%d')) AS DATE) AS month,
       count(*) AS reviews, count(DISTINCT review_author) AS authors
FROM review_rows GROUP BY 1, 2"""

REVIEW_LANGUAGE_MIX_SQL = f"""
SELECT title_url, count(*) AS reviews, count(*) FILTER (WHERE letters > 2 * ascii) AS non_ascii,
       count(*) FILTER (WHERE letters > 2 * ascii) / count(*) AS non_ascii_share
FROM (SELECT title_url, length(regexp_replace(body, '\\P{{L}}+', '', 'g')) AS letters,
             length(regexp_replace(body, '[^A-Za-z]+', '', 'g')) AS ascii
      FROM (SELECT split_part(url, '/reviews/', 1) AS title_url,
                   regexp_replace(review_text, '{FOOTER_RE2}', ' ', 'g') AS body
            FROM (FROM review_rows UNION ALL FROM world_review_rows) WHERE NOT {q.missing('review_text')}))
GROUP BY title_url"""

_EXPANDED = "SELECT src_ord, replace(review_title, 'n''t', ' not') AS review_title, replace(review_text, 'n''t', ' not') AS review_text"
NEGATION_EFFECT_SQL = f"""
SELECT a.src_ord, a.title_score, a.text_score, b.title_score AS title_score_expanded,
       b.text_score AS text_score_expanded,
       {label_sql('a.title_score')} <> {label_sql('b.title_score')}
         OR {label_sql('a.text_score')} <> {label_sql('b.text_score')} AS label_changed
FROM ({scored_sql(CLEANED_REVIEWS, 'src_ord', 'review_title', 'review_text')}) a
JOIN ({scored_sql(f"{_EXPANDED} FROM ({CLEANED_REVIEWS})", 'src_ord', 'review_title', 'review_text')}) b USING (src_ord)
WHERE contains(a.review_title, 'n''t') OR contains(a.review_text, 'n''t')"""

LEXICON_GAPS_SQL = f"""
WITH known AS (SELECT token FROM lexicon UNION SELECT token FROM modifiers),
raws AS (SELECT src_ord, vader_prediction_rtext AS label,
                unnest(string_split_regex(lower(review_text), '{_RE2_WS}')) AS raw FROM ({LABEL_REVIEWS_SQL})),
words AS (SELECT src_ord, label, regexp_replace(raw, '{_RE2_EDGE_PUNCT}', '', 'g') AS word FROM raws
          WHERE raw NOT IN (FROM known))
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative
FROM (SELECT DISTINCT * FROM words WHERE length(word) >= 2 AND word NOT IN (FROM known)) GROUP BY word"""
