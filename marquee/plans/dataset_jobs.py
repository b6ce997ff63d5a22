"""The whole data set: every stage in one run, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import credits as cr
from marquee.operators import extract as ex
from marquee.plans import crawl_jobs, page_jobs
from marquee.session import fresh_work_path, stored
from marquee.sources.publish import publish_tables
from marquee.sources.tables import read_table


def dataset_tables(credits: DataFrame, snapshots: DataFrame, lexicon: DataFrame,
                   modifiers: DataFrame) -> dict[str, DataFrame]:
    """The six tables of the data set, from exported credits and stored pages.

    Every current page is parsed once, and each table that others start from
    is made once.
    """
    parsed = stored(ex.parsed_current(snapshots), "parsed-pages")
    actors = stored(ex.actor_list(parsed), "actors")
    matched = stored(page_jobs.match_pages_of(actors, snapshots), "matched-actors")
    titles = stored(cr.build_titles(credits), "titles")
    reviews = stored(crawl_jobs.crawl_reviews(cr.lead_cast(titles), ex.search_hits(parsed), parsed), "crawled-reviews")
    return {"actors": actors, "actor_bios": page_jobs.bios_of(matched, parsed),
            "credits": page_jobs.filmography_of(matched, parsed), "titles": titles, "reviews": reviews,
            "labelled_reviews": crawl_jobs.label_crawled(reviews, lexicon, modifiers)}


# Columns that only number pages and rows.
NUMBERS = ("page_id", "rank", "row_pos", "review_pos")


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows added to, removed from and unchanged in each table, whatever their order and numbers.

    Repeated rows count each time.
    """
    def change(name: str) -> DataFrame:
        columns = [c for c in before[name].columns if c not in NUMBERS]
        both = before[name].select(*columns, F.lit(1).alias("_old")).unionByName(after[name].select(*columns, F.lit(0).alias("_old")))
        rows = both.groupBy(*columns).agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        return rows.agg(F.lit(name).alias("table_name"), total(F.col("old")).alias("rows_before"), total(F.col("new")).alias("rows_after"),
                        total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
                        total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
                        total(F.least("old", "new")).alias("unchanged"))
    return reduce(DataFrame.unionByName, map(change, before))


def refresh_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the data set again with the pages of a second crawl, and count what changed in each table."""
    credits, pages, *words = _inputs(spark, base_dir)
    before = dataset_tables(credits, pages, *words)
    both = pages.unionByName(read_table(spark, base_dir, "recrawl_snapshots"))
    after = {name: stored(df, name) for name, df in dataset_tables(credits, both, *words).items()}
    publish_tables(spark, out_dir or fresh_work_path(spark, "dataset"), after)
    return table_changes(before, after)


def _inputs(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, t) for t in ("credit_rows", "page_snapshots", "lexicon", "modifiers")]


def publish_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables to `out_dir` as headed CSV; returns each table's rows and location.

    A second run replaces every table by a new version; see `marquee.sources.publish`.
    """
    return publish_tables(spark, out_dir or fresh_work_path(spark, "dataset"), dataset_tables(*_inputs(spark, base_dir)))
