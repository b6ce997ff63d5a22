"""Jobs over stored page snapshots: page choice, extraction, actor crawl."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators import credits as cr
from marquee.operators import extract as ex
from marquee.session import fresh_work_path, stored
from marquee.sources import csv as csvio
from marquee.sources.tables import read_table

SNAPSHOT_COLUMNS = ("page_id", "page_kind", "url", "status", "html", "query_title",
                    "query_cast", "fetched_at")


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_snapshots")


def _parsed(spark: SparkSession, base_dir: str, kind: str | None = None) -> DataFrame:
    return ex.parsed_current(_snapshots(spark, base_dir), kind)


def page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.current_pages(_snapshots(spark, base_dir)).select(*SNAPSHOT_COLUMNS)


CURRENT_PAGES_SQL = """
SELECT * FROM page_snapshots WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1"""
PAGE_SCAN_SQL = ("SELECT page_id, page_kind, url, status, html, query_title, query_cast, "
                 f"fetched_at FROM ({CURRENT_PAGES_SQL})")


def route_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.route_by_status(_snapshots(spark, base_dir))


ROUTE_BY_STATUS_SQL = """
SELECT page_id, url, status, CASE WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
                                  ELSE 'failed' END AS route FROM page_snapshots"""


def title_url(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _snapshots(spark, base_dir).where(F.col("page_kind") == "reviews")
    return s.select("page_id", "url", tx.title_url(F.col("url")).alias("title_url"))


TITLE_URL_SQL = f"""
SELECT page_id, url, replace(url, '{tx.REVIEWS_SUFFIX}', '') AS title_url
FROM page_snapshots WHERE page_kind = 'reviews'"""


def refetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.fetch_history(_snapshots(spark, base_dir))


REFETCH_OUTCOMES_SQL = """
SELECT url, arg_max(page_kind, (fetched_at, page_id)) AS page_kind, count(*) AS fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(status, (fetched_at, page_id)) AS last_status,
       bool_or(coalesce(status = 200 AND html IS NOT NULL, false)) AS usable,
       NOT arg_min(coalesce(status = 200 AND html IS NOT NULL, false), (fetched_at, page_id))
         AND bool_or(coalesce(status = 200 AND html IS NOT NULL, false)) AS recovered
FROM page_snapshots GROUP BY url"""


def rejected_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = _snapshots(spark, base_dir)
    return ex.rejected_pages(snaps, ex.parsed_current(snaps, "profile"))


# --- listing pages -------------------------------------------------------------

def extract_actor_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.actor_names(_parsed(spark, base_dir, "listing"))


def extract_listing_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.listing_range(_parsed(spark, base_dir, "listing"))


def cap_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _parsed(spark, base_dir, "listing")
    return ex.cap_actors(parsed)


def actor_list_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.actor_list(_parsed(spark, base_dir, "listing"))


def build_actor_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked slugs; stored as a table and as CSV with a 1-based index."""
    out = fresh_work_path(spark, "actor_list")
    actor_list_table(spark, base_dir).write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    csvio.write_csv_with_index_column(stored, f"{out}/csv", "rank", ["slug"])
    return stored


def slug_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    actors = actor_list_table(spark, base_dir)
    g = actors.groupBy("slug").agg(F.count_distinct("name").alias("names"),
                                   F.count(F.lit(1)).alias("listings"),
                                   F.min("rank").alias("first_rank"))
    return g.where(F.col("names") >= 2)


# --- actor names of the credit export --------------------------------------------

def _cast_names(spark: SparkSession, base_dir: str) -> DataFrame:
    credits = read_table(spark, base_dir, "credit_rows")
    return credits.where(F.col("cast_name").isNotNull()).select("cast_name").distinct()


def actor_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cast_names(spark, base_dir).select("cast_name",
                                               tx.actor_slug(F.col("cast_name")).alias("slug"))


def fold_accents(spark: SparkSession, base_dir: str) -> DataFrame:
    slugs = actor_slug(spark, base_dir).select("slug").distinct()
    return slugs.select("slug", tx.fold_accents(F.col("slug")).alias("folded"))


def profile_url(spark: SparkSession, base_dir: str) -> DataFrame:
    names = _cast_names(spark, base_dir)
    return names.select("cast_name", tx.profile_url(tx.actor_slug(F.col("cast_name")))
                        .alias("profile_url"))


# --- profile pages -------------------------------------------------------------

def extract_actor_bios(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.actor_bios(_parsed(spark, base_dir, "profile"))


def birth_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_actor_bios(spark, base_dir).select("page_id", "birthday_raw", "birth_date")


def strip_field_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.field_labels(_parsed(spark, base_dir, "profile"))


def clean_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.table_rows(_parsed(spark, base_dir, "profile")).select(
        "page_id", "table_kind", "row_pos", "cells")


def pad_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.table_rows(_parsed(spark, base_dir, "profile")).select(
        "page_id", "table_kind", "row_pos", ex.pad_cells(F.col("cells")).alias("padded"))


def compact_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ex.table_rows(_parsed(spark, base_dir, "profile"))
    return rows.select("page_id", "table_kind", "row_pos",
                       ex.compact_cells(ex.pad_cells(F.col("cells")), F.col("actor"))
                       .alias("cell_values"))


def _page_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.credit_rows_of_pages(_parsed(spark, base_dir, "profile"))


def name_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    return _page_credits(spark, base_dir).drop("url")


def extract_movie_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _page_credits(spark, base_dir)
    return c.where(F.col("table_kind") == "movie").drop("url", "table_kind")


def extract_tv_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _page_credits(spark, base_dir)
    return c.where(F.col("table_kind") == "tv").drop("url", "table_kind")


def union_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.union_credits(_page_credits(spark, base_dir))


# --- search and reviews pages --------------------------------------------------

def extract_search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.search_hits(_parsed(spark, base_dir, "search")).drop("fetched_at")


def extract_review_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.review_totals(_parsed(spark, base_dir, "reviews"))


def zip_review_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.review_field_counts(_parsed(spark, base_dir, "reviews")).drop("url")


def misaligned_review_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    c = ex.review_field_counts(_parsed(spark, base_dir, "reviews"))
    lost = F.greatest("n_titles", "n_contents", "n_authors", "n_dates") - F.col("paired")
    return c.where(~F.col("aligned")).select("page_id", "url", "n_titles", "n_contents",
                                             "n_authors", "n_dates", lost.alias("lost"))


def extract_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.reviews_of_pages(_parsed(spark, base_dir, "reviews"))


def reattribute_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawled review of both crawls with its own author, date and headline."""
    pages = _snapshots(spark, base_dir).unionByName(read_table(spark, base_dir, "recrawl_snapshots"))
    return ex.own_reviews(ex.parsed_current(pages, "reviews"))


def credit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits that came, went or changed on actors' profile pages between the two crawls."""
    crawls = [stored(ex.parsed_current(read_table(spark, base_dir, t), "profile"), t) for t in ("page_snapshots", "recrawl_snapshots")]
    return ex.credit_changes(*crawls)


def review_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_reviews(spark, base_dir).select("page_id", "review_pos", "date_raw",
                                                   "review_date")


# --- actor crawl -----------------------------------------------------------------
#
# The functions ending in `_of` take the actor list, the snapshots and the
# parsed profile pages as DataFrames, so a job can build each of them once.

def match_pages_of(actors: DataFrame, snaps: DataFrame) -> DataFrame:
    """Each rank's profile URL and the current profile page at that URL."""
    # Only ids and urls are needed here, so no page body is read.
    pages = (snaps.where(F.col("page_kind") == "profile").select("page_id", "url")
             .join(ex.current_page_ids(snaps), "page_id", "left_semi")
             .select(F.col("url").alias("profile_url"), "page_id"))
    ranks = actors.select("rank", "slug", tx.profile_url(F.col("slug")).alias("profile_url"))
    return ranks.join(pages, "profile_url", "left").select("rank", "slug", "profile_url", "page_id")


def bios_of(matched: DataFrame, parsed_profiles: DataFrame) -> DataFrame:
    bios = ex.actor_bios(parsed_profiles).drop("url")
    return matched.join(bios, "page_id").select(
        "rank", "picture", "name", "birthday_raw", "birth_date", "birthplace")


def missing_of(matched: DataFrame, snaps: DataFrame, parsed_profiles: DataFrame) -> DataFrame:
    """Listed actors without a biography, with the first reason that applies."""
    history = (snaps.select("url", ex.usable(F.col("status"), F.col("html")).alias("_ok"),
                            F.coalesce(F.col("status") == 404, F.lit(False)).alias("_404"))
               .groupBy("url").agg(F.max("_ok").alias("_usable"), F.max("_404").alias("_any404")))
    have = ex.actor_bios(parsed_profiles).select("page_id", F.lit(True).alias("_bio"))
    # Most actors have no page; a key of their own keeps them out of one null partition.
    m = (matched.join(history, matched.profile_url == history.url, "left")
         .withColumn("_key", F.coalesce("page_id", -F.col("rank")))
         .join(have.withColumnRenamed("page_id", "_key"), "_key", "left"))
    reason = (F.when(F.col("url").isNull(), "never_fetched")
              .when(~F.col("_usable") & F.col("_any404"), "not_found")
              .when(~F.col("_usable"), "failed")
              .when(F.col("_bio").isNull(), "incomplete"))
    return m.select("rank", "slug", "profile_url", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def filmography_of(matched: DataFrame, parsed_profiles: DataFrame) -> DataFrame:
    credits = ex.credit_rows_of_pages(parsed_profiles).drop("url")
    return (matched.where(F.col("page_id").isNotNull()).select("rank", "page_id")
            .join(credits, "page_id")
            .select("rank", "table_kind", "row_pos", *ex.CREDIT_NAMES))


def _crawl_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    snaps = _snapshots(spark, base_dir)
    matched = match_pages_of(actor_list_table(spark, base_dir), snaps)
    return matched, snaps, ex.parsed_current(snaps, "profile")


def match_actor_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = _snapshots(spark, base_dir)
    return match_pages_of(actor_list_table(spark, base_dir), snaps)


def actor_bios_table(spark: SparkSession, base_dir: str) -> DataFrame:
    matched, _, parsed = _crawl_inputs(spark, base_dir)
    return bios_of(matched, parsed)


def build_actor_bios(spark: SparkSession, base_dir: str) -> DataFrame:
    """One biography per rank with a complete page; stored and written as CSV."""
    out = fresh_work_path(spark, "actor_bios")
    actor_bios_table(spark, base_dir).write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    csvio.write_csv_indexed(stored, f"{out}/csv", ["rank"],
                            ["picture", "name", "birth_date", "birthplace"], start=0)
    return stored


def missing_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    matched, snaps, parsed = _crawl_inputs(spark, base_dir)
    return missing_of(matched, snaps, parsed)


def filmography_table(spark: SparkSession, base_dir: str) -> DataFrame:
    matched, _, parsed = _crawl_inputs(spark, base_dir)
    return filmography_of(matched, parsed)


def build_filmography(spark: SparkSession, base_dir: str) -> DataFrame:
    """All film and TV credits of listed actors, plus biographies and a
    report of actors without a usable profile, all written under one folder.

    The actor matches and the page pass over profile pages are stored once
    and every output is derived from the stored tables.
    """
    out = fresh_work_path(spark, "filmography")
    snaps = _snapshots(spark, base_dir)
    match_pages_of(actor_list_table(spark, base_dir), snaps).write.parquet(
        f"{out}/matched")
    ex.parsed_current(snaps, "profile").write.parquet(f"{out}/parsed_profiles")
    matched = spark.read.parquet(f"{out}/matched")
    parsed = spark.read.parquet(f"{out}/parsed_profiles")
    filmography_of(matched, parsed).write.parquet(f"{out}/credits")
    bios_of(matched, parsed).write.parquet(f"{out}/bios")
    missing_of(matched, snaps, parsed).write.parquet(f"{out}/missing")
    stored = spark.read.parquet(f"{out}/credits")
    order = stored.withColumn("_k", F.when(F.col("table_kind") == "movie", 0).otherwise(1))
    csvio.write_csv_indexed(order, f"{out}/credits_csv", ["rank", "_k", "row_pos"],
                            list(ex.CREDIT_NAMES), start=0)
    return stored


def refetch_plan(matched: DataFrame, snaps: DataFrame, parsed_profiles: DataFrame, max_age_days: float = 60,
                 as_of: datetime | None = None) -> DataFrame:
    """Whether each listed actor's profile page has to be fetched again, and why.

    Pages that the site lacks and those at most `max_age_days` old are left
    alone. `as_of` is the time from which ages count, by default that of the
    latest fetch.
    """
    latest = F.lit(as_of) if as_of else F.lit(snaps.agg(F.max("fetched_at")).first()[0])
    missing = missing_of(matched, snaps, parsed_profiles).select("rank", "reason")
    # Ranks without a page get a key of their own, which keeps them out of one null partition.
    fetched = snaps.select(F.col("page_id").alias("_key"), F.col("fetched_at").alias("last_fetched_at"))
    m = (matched.withColumn("_key", F.coalesce("page_id", -F.col("rank"))).join(fetched, "_key", "left")
         .join(missing, "rank", "left"))
    old = F.unix_micros(latest.cast("timestamp")) - F.unix_micros("last_fetched_at") > F.lit(max_age_days * 86_400_000_000)
    reason = F.coalesce("reason", F.when(old, "stale").otherwise("fresh"))
    return m.select("rank", "slug", "profile_url", "last_fetched_at", reason.alias("reason"),
                    (~reason.isin("not_found", "fresh")).alias("refetch"))


def profile_refetch_plan(spark: SparkSession, base_dir: str, max_age_days: float = 60) -> DataFrame:
    matched, snaps, parsed = _crawl_inputs(spark, base_dir)
    return refetch_plan(stored(matched, "matched-actors"), snaps, parsed, max_age_days)


def careers_of(bios: DataFrame, filmography: DataFrame) -> DataFrame:
    """Per biography: credits, titles, active years and mean critics score.

    Rows without a cast name have their values in the wrong columns, so they
    count as credits only.
    """
    sound = F.col("cast_name").isNotNull()
    years = F.transform(F.regexp_extract_all("year", F.lit("(?<![0-9])[0-9]{4}(?![0-9])"), 0), lambda y: y.cast("int"))
    score = F.when(sound, cr.percent(F.col("tomatometer")))
    per_rank = filmography.groupBy("rank").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct(F.when(sound, F.col("title"))).alias("titles"),
        F.min(F.when(sound, F.array_min(years))).alias("first_year"), F.max(F.when(sound, F.array_max(years))).alias("last_year"),
        F.count(score).alias("scored"), F.avg(score).alias("mean_tomatometer"))
    none = [F.coalesce(c, F.lit(0)).alias(c) for c in ("credits", "titles")]
    return bios.select("rank", "name", "birth_date").join(per_rank, "rank", "left").select(
        "rank", "name", "birth_date", *none, "first_year", "last_year",
        F.coalesce("scored", F.lit(0)).alias("scored"), "mean_tomatometer")


def actor_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career summaries of all listed actors with a complete profile page."""
    matched, _, parsed = _crawl_inputs(spark, base_dir)
    matched, parsed = stored(matched, "matched-actors"), stored(parsed, "parsed-profiles")
    return careers_of(bios_of(matched, parsed), filmography_of(matched, parsed))


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of counts for a crawl-extraction run.

    Every page is parsed once and its fields are stored; each counted row then
    contributes its metric names to one union, which a pivot counts.
    """
    out = fresh_work_path(spark, "run_totals")
    snaps = _snapshots(spark, base_dir)
    ex.parsed_current(snaps).write.parquet(out)
    parsed = spark.read.parquet(out)
    tagged = {"current_pages": parsed, "names": ex.actor_names(parsed), "bios": ex.actor_bios(parsed),
              "credits": ex.credit_rows_of_pages(parsed), "reviews": ex.reviews_of_pages(parsed)}
    metrics = ex.route_by_status(snaps).select(F.explode(F.array(F.lit("snapshots"), "route")).alias("metric"))
    for name, df in tagged.items():
        metrics = metrics.unionAll(df.select(F.lit(name)))
    names = ["snapshots", "ok", "not_found", "failed", *tagged]
    counts = metrics.groupBy().pivot("metric", names).agg(F.count(F.lit(1)))
    return counts.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
