"""Operators over exported review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators.sentiment import EDGE_PUNCT, idiom_matches, label_columns, score_columns
from marquee.session import stored
from marquee.sources.tables import REVIEW_FIELDS

LABEL_COLUMNS = {"review_title": "vader_prediction_rtitle",
                 "review_text": "vader_prediction_rtext"}


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Keep rows whose six review fields are all present (not null-like)."""
    complete = F.lit(True)
    for c in REVIEW_FIELDS:
        complete = complete & ~tx.is_missing(F.col(c))
    return reviews.where(complete)


def clean_texts(reviews: DataFrame) -> DataFrame:
    """Replace each helpfulness footer in title and body by one space."""
    return reviews.withColumns({
        "review_title": tx.strip_vote_footer(F.col("review_title")),
        "review_text": tx.strip_vote_footer(F.col("review_text"))})


def label_reviews(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  expand: bool = False, idioms: DataFrame | None = None,
                  columns: dict[str, str] = LABEL_COLUMNS) -> DataFrame:
    """Complete rows, cleaned, with a polarity label for title and body.

    With `expand`, contracted negations in both texts are written out first;
    with `idioms`, set phrases are scored as a whole. `columns` maps the texts
    to label to their label columns.
    """
    cleaned = clean_texts(drop_incomplete(reviews)).select("src_ord", *REVIEW_FIELDS)
    if expand:
        cleaned = cleaned.withColumns({c: tx.expand_negations(F.col(c)) for c in LABEL_COLUMNS})
    return label_columns(cleaned, ["src_ord"], columns, lexicon, modifiers, idioms)


def expanded_scores(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """All complete reviews with contracted negations written out, the scores of these texts, and the
    texts as they were (`_title`, `_text`) where either holds a contraction."""
    cleaned = clean_texts(drop_incomplete(reviews)).select("src_ord", *REVIEW_FIELDS)
    some = F.col("review_title").contains("n't") | F.col("review_text").contains("n't")
    both = cleaned.select("*", F.when(some, F.col("review_title")).alias("_title"), F.when(some, F.col("review_text")).alias("_text"))
    both = both.withColumns({c: tx.expand_negations(F.col(c)) for c in LABEL_COLUMNS})
    return score_columns(both, ["src_ord"], {"review_title": "title_score_expanded", "review_text": "text_score_expanded"}, lexicon, modifiers)


def negation_effect(expanded: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Scores of the reviews with an n't, as they are and with it written out; `expanded` is from `expanded_scores`."""
    some = expanded.where("_text is not null").select("src_ord", "_title", "_text", "title_score_expanded", "text_score_expanded")
    scores = {"_title": "title_score", "_text": "text_score"}
    changed = [tx.polarity_label(F.col(c)) != tx.polarity_label(F.col(f"{c}_expanded")) for c in scores.values()]
    return score_columns(some, ["src_ord"], scores, lexicon, modifiers).select(
        "src_ord", *scores.values(), "title_score_expanded", "text_score_expanded", (changed[0] | changed[1]).alias("label_changed"))


def title_keywords(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The k words that set each title's reviews apart: the share of its reviews that use the word, times
    the logarithm of how rare the word is among titles."""
    title = F.substring_index("url", "/reviews/", 1).alias("title_url")
    words = F.array_distinct(F.transform(F.split(F.lower("review_text"), tx.WS_CLASS + "+"), lambda w: F.regexp_replace(w, EDGE_PUNCT, "")))
    sizes = labelled.groupBy(title).agg(F.count(F.lit(1)).alias("all"))
    uses = stored(labelled.select(title, F.explode(words).alias("word")).where(F.length("word") >= 2)
                  .groupBy("title_url", "word").agg(F.count(F.lit(1)).alias("reviews")), "title-words")
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    total = sizes.count()
    weight = F.round(F.col("reviews") / F.col("all") * F.log(F.lit(total) / F.col("titles")), 6)
    weighed = uses.join(spread, "word").join(sizes, "title_url").select("title_url", "word", "reviews", weight.alias("weight"))
    place = F.row_number().over(Window.partitionBy("title_url").orderBy(F.desc("weight"), "word"))
    return (weighed.where("weight > 0").withColumn("position", place).where(F.col("position") <= k)
            .select("title_url", "position", "word", "reviews", "weight"))


def idiom_effect(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame, idioms: DataFrame) -> DataFrame:
    """Scores of the complete reviews that hold a set phrase, word by word and with phrases as a whole."""
    cleaned = clean_texts(drop_incomplete(reviews)).select("src_ord", *LABEL_COLUMNS)
    texts = cleaned.repartition("src_ord").select("src_ord", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in LABEL_COLUMNS])).alias("t"))
    tokens = texts.select("src_ord", "t.field", F.posexplode(F.split("t.text", tx.WS_CLASS + "+")).alias("pos", "raw"))
    holding = idiom_matches(tokens.where("raw <> ''"), ["src_ord"], idioms).select("src_ord").distinct()
    some = stored(cleaned.join(holding, "src_ord", "left_semi"), "idiom-reviews")
    plain = {"review_title": "title_score", "review_text": "text_score"}
    whole = {c: f"{name}_idioms" for c, name in plain.items()}
    both = (score_columns(some, ["src_ord"], plain, lexicon, modifiers).drop(*LABEL_COLUMNS)
            .join(score_columns(some, ["src_ord"], whole, lexicon, modifiers, idioms).drop(*LABEL_COLUMNS), "src_ord"))
    changed = [tx.polarity_label(F.col(plain[c])) != tx.polarity_label(F.col(whole[c])) for c in plain]
    return both.select("src_ord", *plain.values(), *whole.values(), (changed[0] | changed[1]).alias("label_changed"))


def lexicon_gaps(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Per word that neither table has: the reviews whose body uses it, and how many are positive or negative.

    A word in the tables with its edge punctuation (such as ':d') is known as well.
    """
    body = {"review_text": "label"}
    labelled = label_columns(clean_texts(drop_incomplete(reviews)).select("src_ord", "review_text"),
                             ["src_ord"], body, lexicon, modifiers)
    known = lexicon.select("token").union(modifiers.select("token"))
    edged = [r.token for r in known.where(F.col("token").rlike(EDGE_PUNCT)).collect()]  # emoticons and the like, which are few
    raws = F.filter(F.split(F.lower("review_text"), tx.WS_CLASS + "+"), lambda raw: ~raw.isin(edged))
    # Repeats are dropped inside the review's own row, so only counts are gathered.
    words = F.array_distinct(F.transform(raws, lambda raw: F.regexp_replace(raw, EDGE_PUNCT, "")))
    unknown = (labelled.select("label", F.explode(words).alias("word")).where(F.length("word") >= 2)
               .join(known.select(F.col("token").alias("word")), "word", "left_anti"))
    return unknown.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"))


def language_mix(reviews: DataFrame) -> DataFrame:
    """Per title url, the reviews with a body and those whose letters are mostly not ASCII."""
    body = tx.strip_vote_footer(F.col("review_text"))
    letters = F.length(F.regexp_replace(body, r"\P{L}+", ""))
    ascii_letters = F.length(F.regexp_replace(body, "[^A-Za-z]+", ""))
    mixed = reviews.where(~tx.is_missing(F.col("review_text"))).select(
        F.substring_index("url", "/reviews/", 1).alias("title_url"), (letters > 2 * ascii_letters).alias("_other"))
    return mixed.groupBy("title_url").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("_other").alias("non_ascii")).withColumn(
        "non_ascii_share", F.col("non_ascii") / F.col("reviews"))


def stand_in_score(src_ord) -> F.Column:
    return ((src_ord % 2001) - 1000).cast("double") / 10000.0


def cap_reviews(reviews: DataFrame, cap: int = 250) -> DataFrame:
    """At most the first `cap` rows of each url, by src_ord.

    The row_number filter is planned as a window group limit, which already
    keeps only `cap` rows per url on the map side, so a title holding a large
    share of the rows does not flood one task.
    """
    w = Window.partitionBy("url").orderBy("src_ord")
    return (reviews.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= cap).drop("_rn"))


def first_copies(reviews: DataFrame) -> DataFrame:
    """One row per group of byte-identical reviews: the first copy and its count.

    Grouping keys are the six review fields themselves, so a heavily reviewed
    title spreads over many groups; `min` and `count` combine map-side.
    """
    g = reviews.groupBy(*REVIEW_FIELDS).agg(
        F.min(F.struct("src_ord", "source_file")).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return g.select(F.col("_first.src_ord").alias("src_ord"),
                    F.col("_first.source_file").alias("source_file"),
                    *REVIEW_FIELDS, "copies")


def top_reviewed_titles(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k title urls with the most rows (a top-k, not a full sort)."""
    counts = (reviews.select(F.substring_index("url", "/reviews/", 1).alias("title_url"))
              .groupBy("title_url").agg(F.count(F.lit(1)).alias("reviews")))
    top = counts.orderBy(F.desc("reviews"), "title_url").limit(k)
    # At most k rows remain, so a window without partition is cheap here.
    rank = F.row_number().over(Window.orderBy(F.desc("reviews"), "title_url"))
    return top.select(rank.cast("int").alias("rank"), "title_url", "reviews")


def approx_distinct_reviewers(reviews: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct authors per url, plus exact rows.

    The sketch starts as a short list, so urls with few reviews keep little
    state. It skips empty text, so authors go in as hashes.
    """
    author = F.when(F.col("review_author").isNotNull(), F.xxhash64("review_author"))
    return reviews.groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(author, log_buckets)).cast("double").alias("reviewers_est"))


def approx_review_lengths(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of body length per url."""
    bodies = reviews.where(~tx.is_missing(F.col("review_text")))
    q = F.percentile_approx(F.length("review_text"), [0.5, 0.9], accuracy)
    g = bodies.groupBy("url").agg(F.count(F.lit(1)).alias("bodies"), q.alias("_q"))
    return g.select("url", "bodies", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"))


def title_sentiment_summary(labelled: DataFrame) -> DataFrame:
    body = F.col("vader_prediction_rtext")
    return labelled.groupBy("url").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(body == "positive").alias("positive"),
        F.count_if(body == "neutral").alias("neutral"),
        F.count_if(body == "negative").alias("negative"),
        F.count_if(F.col("vader_prediction_rtitle") == "positive").alias("title_positive"))


def label_agreement(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy(F.col("vader_prediction_rtitle").alias("title_label"),
                             F.col("vader_prediction_rtext").alias("text_label"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def review_months(reviews: DataFrame) -> DataFrame:
    """Exported reviews per title url and calendar month of review_date.

    Dates are the export's `YYYY-MM-DD` text; rows whose date does not parse
    count under a null month, so every row is counted once.
    """
    month = F.date_trunc("month", F.try_to_date(F.col("review_date"), "yyyy-MM-dd")).cast("date")
    title_url = F.substring_index("url", "/reviews/", 1)
    return (reviews.groupBy(title_url.alias("title_url"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("review_author").alias("authors")))
