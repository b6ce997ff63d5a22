"""The review crawl over stored pages: work list → search hit → reviews → labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators import credits as cr
from marquee.operators import extract as ex
from marquee.operators import reviews as rv
from marquee.operators.sentiment import label_columns
from marquee.plans.credit_jobs import titles_table, write_titles
from marquee.plans.review_jobs import labelled_reviews
from marquee.session import fresh_work_path, stored
from marquee.sources import csv as csvio
from marquee.sources.tables import read_table

REVIEW_CAP = 250
_TITLE_IN_URL = r"/title/(tt[0-9]+)/"


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_snapshots")


def resolve(work: DataFrame, hits: DataFrame) -> DataFrame:
    """Work rows (id, title, lead_cast) → title id of the first search hit.

    Among several current search pages for the same query the latest fetched
    one wins (ties: larger page_id); rows without a rank-1 title id are absent.
    """
    first = hits.where(F.col("hit_rank") == 1)
    w = Window.partitionBy("query_title", "query_cast").orderBy(F.desc("fetched_at"),
                                                                F.desc("page_id"))
    chosen = (first.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
              .select(F.col("query_title").alias("title"), F.col("query_cast").alias("lead_cast"),
                      "title_id"))
    return (work.join(chosen, ["title", "lead_cast"])
            .where(F.col("title_id").isNotNull())
            .select("id", "title", "lead_cast", "title_id"))


def reviews_by_title_id(parsed_reviews: DataFrame) -> DataFrame:
    """Extracted review rows keyed by every title id their page URL names."""
    titled = parsed_reviews.withColumn("title_id", F.explode(F.array_distinct(F.regexp_extract_all(
        "url", F.lit(_TITLE_IN_URL), 1))))
    return ex.reviews_of_pages(titled, "title_id").where(F.col("review_pos") <= REVIEW_CAP)


def crawl_reviews(work: DataFrame, hits: DataFrame, parsed_reviews: DataFrame) -> DataFrame:
    resolved = resolve(work, hits)
    rows = reviews_by_title_id(parsed_reviews)
    return resolved.join(rows, "title_id").select(
        F.col("id").alias("work_id"), "page_id", "review_pos", "url", "movie_name",
        "review_title", "review_text", "review_author", "review_date")


def _inputs(spark: SparkSession, base_dir: str, titles: DataFrame | None = None):
    snaps = _snapshots(spark, base_dir)
    titles = titles_table(spark, base_dir) if titles is None else titles
    work = cr.lead_cast(titles)
    hits = ex.search_hits(ex.parsed_current(snaps, "search"))
    parsed_reviews = ex.parsed_current(snaps, "reviews")
    return work, hits, parsed_reviews


def resolve_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    work, hits, _ = _inputs(spark, base_dir)
    return resolve(work, hits)


def reviews_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl_reviews(*_inputs(spark, base_dir))


def unresolved(work: DataFrame, snaps: DataFrame, hits: DataFrame,
               parsed_reviews: DataFrame, crawled: DataFrame) -> DataFrame:
    """Work rows without crawled reviews, with the first reason that applies."""
    pages = (ex.current_pages(snaps, "search")
             .select(F.col("query_title").alias("title"), F.col("query_cast").alias("lead_cast"))
             .distinct().withColumn("_page", F.lit(True)))
    resolved = resolve(work, hits).select("id", "title_id")
    review_ids = (parsed_reviews.select(F.explode(F.array_distinct(F.regexp_extract_all(
        "url", F.lit(_TITLE_IN_URL), 1))).alias("title_id")).distinct()
        .withColumn("_rpage", F.lit(True)))
    done = crawled.select(F.col("work_id").alias("id")).distinct().withColumn("_done", F.lit(True))
    w = (work.join(pages, ["title", "lead_cast"], "left")
         .join(resolved, "id", "left")
         # Most rows have no title id; a key of their own keeps them out of one null partition.
         .withColumn("_key", F.coalesce("title_id", F.concat(F.lit("#"), "id")))
         .join(review_ids.withColumnRenamed("title_id", "_key"), "_key", "left")
         .join(done, "id", "left"))
    reason = (F.when(F.col("_page").isNull(), "no_search_page")
              .when(F.col("title_id").isNull(), "no_hit")
              .when(F.col("_rpage").isNull(), "no_reviews_page")
              .otherwise("no_reviews"))
    return w.where(F.col("_done").isNull()).select("id", "title", "lead_cast",
                                                   reason.alias("reason"))


def _stored_inputs(spark: SparkSession, base_dir: str, out: str):
    """The crawl inputs with the page pass output stored once under `out`,
    for jobs that use the parsed pages more than once."""
    work, hits, parsed_reviews = _inputs(spark, base_dir)
    hits.write.parquet(f"{out}/search_hits")
    parsed_reviews.write.parquet(f"{out}/parsed_reviews")
    return work, spark.read.parquet(f"{out}/search_hits"), spark.read.parquet(f"{out}/parsed_reviews")


def unresolved_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_work_path(spark, "unresolved")
    work, hits, parsed_reviews = _stored_inputs(spark, base_dir, out)
    crawled = crawl_reviews(work, hits, parsed_reviews)
    return unresolved(work, _snapshots(spark, base_dir), hits, parsed_reviews, crawled)


def build_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawled reviews per work row; written as CSV, with a report of work
    rows that found no search hit."""
    out = fresh_work_path(spark, "crawled_reviews")
    work, hits, parsed_reviews = _stored_inputs(spark, base_dir, out)
    crawl_reviews(work, hits, parsed_reviews).write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    csvio.write_csv(stored, f"{out}/csv")
    (unresolved(work, _snapshots(spark, base_dir), hits, parsed_reviews, stored)
     .where(F.col("reason").isin("no_search_page", "no_hit"))
     .write.parquet(f"{out}/no_hit"))
    return stored


CRAWL_LABELS = {"review_title": "vader_prediction_rtitle", "review_text": "vader_prediction_rtext"}
CRAWL_KEY = ["work_id", "page_id", "review_pos"]


def label_crawled(crawled: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    kept = crawled.where(F.col("review_title").isNotNull() & F.col("review_text").isNotNull()
                         & F.col("review_author").isNotNull() & F.col("review_date").isNotNull()
                         & ~tx.is_missing(F.col("movie_name")))
    cleaned = rv.clean_texts(kept).select(*CRAWL_KEY, "review_title", "review_text")
    return label_columns(cleaned, CRAWL_KEY, CRAWL_LABELS, lexicon, modifiers)


def labelled_crawl(spark: SparkSession, base_dir: str,
                   titles: DataFrame | None = None) -> DataFrame:
    """Labelled crawled reviews; pass `titles` to reuse an existing titles table.

    The reviews are stored first, since scoring reads them more than once.
    """
    out = fresh_work_path(spark, "crawled-reviews")
    crawl_reviews(*_inputs(spark, base_dir, titles)).write.parquet(out)
    return label_crawled(spark.read.parquet(out),
                         read_table(spark, base_dir, "lexicon"),
                         read_table(spark, base_dir, "modifiers"))


def label_crawled_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain; titles, crawled reviews and labels are stored as tables."""
    out = fresh_work_path(spark, "crawl")
    titles = write_titles(titles_table(spark, base_dir), out)
    snaps = _snapshots(spark, base_dir)
    crawled = crawl_reviews(cr.lead_cast(titles), ex.search_hits(ex.parsed_current(snaps, "search")),
                            ex.parsed_current(snaps, "reviews"))
    crawled.write.parquet(f"{out}/reviews")
    labelled = label_crawled(spark.read.parquet(f"{out}/reviews"),
                             read_table(spark, base_dir, "lexicon"),
                             read_table(spark, base_dir, "modifiers"))
    labelled.write.parquet(f"{out}/labelled")
    return spark.read.parquet(f"{out}/labelled").select(
        *CRAWL_KEY, "review_title", "review_text", *CRAWL_LABELS.values())


def crawl_plan(work: DataFrame, parsed: DataFrame, cap: int = REVIEW_CAP) -> DataFrame:
    """What the next review crawl has to do for each work-list title.

    search: no search page; skip: the search found nothing; fetch: no reviews
    page; load_more: the page advertises more reviews than were loaded, and
    fewer than `cap` were; done: none of these. Of several reviews pages the
    one with the most loaded reviews counts.
    """
    searched = (parsed.where(F.col("page_kind") == "search")
                .select(F.col("query_title").alias("title"), F.col("query_cast").alias("lead_cast"))
                .distinct().withColumn("_searched", F.lit(True)))
    resolved = resolve(work, ex.search_hits(parsed)).select("id", "title_id")
    best = F.max(F.struct("loaded", "page_id", "advertised")).alias("_page")
    pages = (ex.review_totals(parsed).join(parsed.select("page_id", "url"), "page_id")
             .select(_title_ids("url").alias("_key"), "loaded", "page_id", "advertised").groupBy("_key").agg(best))
    w = (work.join(searched, ["title", "lead_cast"], "left").join(resolved, "id", "left")
         # Most rows have no title id; a key of their own keeps them out of one null partition.
         .withColumn("_key", F.coalesce("title_id", F.concat(F.lit("#"), "id"))).join(pages, "_key", "left"))
    loaded, advertised = F.col("_page.loaded"), F.col("_page.advertised")
    action = (F.when(F.col("_searched").isNull(), "search").when(F.col("title_id").isNull(), "skip")
              .when(F.col("_page").isNull(), "fetch")
              .when((loaded < advertised) & (loaded < cap), "load_more").otherwise("done"))
    return w.select("id", "title", "lead_cast", "title_id", action.alias("action"), loaded.alias("loaded"),
                    advertised.alias("advertised"))


def _title_ids(url: str, end: str = "/"):
    """Every title id that an address names, one row each."""
    return F.explode(F.array_distinct(F.regexp_extract_all(url, F.lit(f"/title/(tt[0-9]+)(?:{end})"), 1)))


def review_crawl_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = _snapshots(spark, base_dir)
    pages = ex.current_pages(snaps).where(F.col("page_kind").isin("search", "reviews"))
    work = stored(cr.lead_cast(titles_table(spark, base_dir)), "work-list")
    return crawl_plan(work, stored(ex.parse_pages(pages), "parsed-pages"))


def critics_and_reviewers(resolved: DataFrame, titles: DataFrame, labelled: DataFrame) -> DataFrame:
    """Critics and audience scores of each resolved title beside the sentiment of its exported reviews.

    Releases with one title id each get all its reviews; titles without any are absent.
    """
    per_title = labelled.select(_title_ids("url", "/|$").alias("title_id"), "vader_prediction_rtext").groupBy("title_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("vader_prediction_rtext") == "positive").alias("_positive"))
    scores = titles.select("id", *[cr.percent(F.col(c)).alias(c) for c in ("tomatometer", "audience_score")])
    return resolved.join(per_title, "title_id").join(scores, "id").select(
        "id", "title", "title_id", "tomatometer", "audience_score", "reviews",
        (F.col("_positive") / F.col("reviews")).alias("positive_share"))


def critics_vs_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    titles = stored(titles_table(spark, base_dir), "titles")
    hits = ex.search_hits(ex.parsed_current(_snapshots(spark, base_dir), "search"))
    return critics_and_reviewers(resolve(cr.lead_cast(titles), hits), titles, labelled_reviews(spark, base_dir))


def titles_with_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    titles = titles_table(spark, base_dir)
    per_work = labelled_crawl(spark, base_dir, titles).groupBy(F.col("work_id").alias("id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("vader_prediction_rtext") == "positive").alias("_pos"))
    t = titles.join(per_work, "id", "left")
    reviews = F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint")
    share = F.when(reviews > 0, F.col("_pos") / reviews)
    return t.select("id", "title", "cast_name", "year", reviews.alias("reviews"),
                    share.cast("double").alias("positive_share"))


def lead_actor_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    titles = titles_table(spark, base_dir)
    work = cr.lead_cast(titles).where(F.col("lead_cast") != "")
    labelled = labelled_crawl(spark, base_dir, titles)
    j = work.join(labelled, work.id == labelled.work_id)
    body = F.col("vader_prediction_rtext")
    return j.groupBy("lead_cast").agg(
        F.count_distinct("work_id").alias("titles"), F.count(F.lit(1)).alias("reviews"),
        F.count_if(body == "positive").alias("positive"),
        F.count_if(body == "negative").alias("negative"))
