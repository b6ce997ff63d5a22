"""Models learned from labelled reviews: a second opinion on sentiment, and titles to suggest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators.indexing import dense_index
from marquee.session import stored

# Sentiment labels by strength; a label's place is its class number.
CLASSES = ("negative", "neutral", "positive")


def hold_out(labelled: DataFrame, share: float) -> DataFrame:
    """Add `title_url` and `held_out`: true for about `share` of the titles, at least one.

    Titles are ordered by a hash of their address, so the same input always gives the same ones.
    """
    rows = labelled.withColumn("title_url", F.substring_index("url", "/reviews/", 1))
    place = F.xxhash64("title_url")
    last = rows.select(place.alias("place")).distinct().agg(F.percentile_approx("place", share)).first()[0]
    return rows.withColumn("held_out", place <= F.lit(last))


def train_sentiment(reviews: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Learn the body label `vader_prediction_rtext` from the words of `review_text`.

    The model takes any table with a `review_text` and can be saved and loaded by Spark.
    """
    label = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("vader_prediction_rtext")) - 1
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{M}\p{N}']+"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features),
        LogisticRegression(featuresCol="_counts", labelCol="_class", probabilityCol="_chances", rawPredictionCol="_raw",
                           predictionCol="_best", maxIter=50, regParam=0.01),
    ]).fit(reviews.select("review_text", label.cast("double").alias("_class")))


def learned_score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add `score`: the chance that a review is positive plus half the chance that it is neutral."""
    chance = lambda k: F.coalesce(F.get(vector_to_array("_chances"), F.lit(k)), F.lit(0.0))
    return model.transform(reviews).withColumn("score", F.least(F.lit(1.0), chance(2) + chance(1) / 2)).drop(
        "_words", "_counts", "_chances", "_raw", "_best")


def second_opinion(labelled: DataFrame, model_path: str, held_out: float = 0.2) -> DataFrame:
    """Scores of the reviews of held-out titles, by a model learned from all other titles' reviews.

    The model is saved to `model_path`. Where no other title has a review, nothing
    can be learned: no model is saved, and every score is 0.5.
    """
    rows = stored(labelled, "reviews-to-learn")
    rows = hold_out(rows, held_out)
    known, unseen = rows.where("not held_out"), rows.where("held_out")
    if known.isEmpty():
        scored = unseen.withColumn("score", F.lit(0.5))
    else:
        train_sentiment(known).save(model_path)
        scored = learned_score(PipelineModel.load(model_path), unseen)
    return scored.select("src_ord", "title_url", F.col("vader_prediction_rtext").alias("label"), "score")


def recommend_titles(labelled: DataFrame, k: int = 10, tastes: int = 32, rank: int = 8) -> DataFrame:
    """Up to `k` titles for each reviewer that they have not reviewed, best first.

    Reviewers and titles get factors by alternating least squares over how each
    reviewer judged each title (1 positive, 0 neutral, -1 negative, averaged).
    Reviewers with like factors share a taste, and each taste ranks all titles once.
    A reviewer of n titles reads the first n + k of that ranking: at least k
    of them are new, so the work grows with the reviews, not with reviewers times titles.
    Reviews without an author are left out; no reviews give no rows. Spark's
    factors take up to 2^31 reviewers.
    """
    verdict = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("vader_prediction_rtext")) - 2
    judged = stored(labelled.where(~tx.is_missing(F.col("review_author"))).groupBy(
        "review_author", F.substring_index("url", "/reviews/", 1).alias("title_url")).agg(
        F.avg(verdict).cast("float").alias("rating")), "judged-titles")
    columns = "review_author string, position int, title_url string, score double"
    if judged.isEmpty():
        return labelled.sparkSession.createDataFrame([], columns)
    authors = stored(dense_index(judged.groupBy("review_author").agg(F.count(F.lit(1)).alias("n")), ["review_author"], "author"), "authors")
    titles = stored(dense_index(judged.select("title_url").distinct(), ["title_url"], "title"), "titles")
    ratings = stored(judged.join(authors, "review_author").join(titles, "title_url").select("author", "title", "rating"), "ratings")
    model = ALS(userCol="author", itemCol="title", ratingCol="rating", rank=rank, regParam=0.1, seed=1).fit(ratings)

    points = model.userFactors.select(F.col("id").alias("author"), array_to_vector("features").alias("features"))
    groups = KMeans(k=tastes, seed=1, predictionCol="taste").fit(points)
    centres = F.lit([[float(x) for x in c] for c in groups.clusterCenters()])
    match = lambda centre: F.aggregate(F.zip_with(centre, "features", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "title"))
    ranking = stored(model.itemFactors.select(F.col("id").alias("title"), F.posexplode(F.transform(centres, match)).alias("taste", "score"))
                     .withColumn("place", place), "title-rankings")

    reads = groups.transform(points).join(authors, "author").select(
        "author", "review_author", "taste", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    new = reads.join(ranking, ["taste", "place"]).join(ratings, ["author", "title"], "left_anti")
    position = F.row_number().over(Window.partitionBy("author").orderBy("place"))
    return (new.withColumn("position", position).where(F.col("position") <= k).join(titles, "title")
            .select("review_author", "position", "title_url", "score"))
