"""Extraction from stored page snapshots.

`current_pages` keeps the latest usable snapshot of each URL, `parse_pages`
runs the page pass once per page, and the remaining functions turn its raw
fields into tables with native expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import html as page_pass
from marquee.functions import text as tx
from marquee.operators.indexing import dense_index
from marquee.session import stored

CREDIT_NAMES = ("tomatometer", "audience_score", "title", "character_name",
                "box_office", "year", "cast_name")


def usable(status: Column, html: Column) -> Column:
    """Status 200 with a body; false (never null) otherwise."""
    return F.coalesce(usable_filter(status, html), F.lit(False))


def usable_filter(status: Column, html: Column) -> Column:
    """The same test as a filter condition, in a form pushed to the scan."""
    return (status == 200) & html.isNotNull()


def route_by_status(snapshots: DataFrame) -> DataFrame:
    route = (F.when(F.col("status") == 200, "ok").when(F.col("status") == 404, "not_found")
             .otherwise("failed"))
    return snapshots.select("page_id", "url", "status", route.alias("route"))


def current_page_ids(snapshots: DataFrame) -> DataFrame:
    """page_id of each url's usable snapshot fetched last (ties: larger page_id).

    Only the narrow columns (url, fetch time, id) take part, and `max` over
    a struct combines map-side, so page bodies are not shuffled here.
    """
    latest = F.max(F.struct("fetched_at", "page_id"))
    return (snapshots.where(usable_filter(F.col("status"), F.col("html")))
            .select("url", "fetched_at", "page_id")
            .groupBy("url").agg(latest.alias("_w"))
            .select(F.col("_w.page_id").alias("page_id")))


def current_pages(snapshots: DataFrame, kind: str | None = None) -> DataFrame:
    """The current snapshot of each url, optionally only those of one kind.

    The kind filter reaches the scan, so only that kind's bodies are read and
    moved by the semi-join with the winning ids.
    """
    pages = snapshots if kind is None else snapshots.where(F.col("page_kind") == kind)
    return pages.join(current_page_ids(snapshots), "page_id", "left_semi")


def fetch_problem() -> Column:
    """Why a snapshot holds no page to extract from, or null."""
    return (F.when(F.col("status") == 404, "not_found")
            .when(F.col("status").isNull() | (F.col("status") != 200), "failed")
            .when(F.col("html").isNull(), "empty"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Run the page pass; the result keeps the page's url, kind and query.

    Snapshots without a page keep their row, with the reason in `problem`.
    """
    problem = fetch_problem()
    inputs = pages.select("page_id", "page_kind", "url", "query_title", "query_cast",
                          F.unix_micros("fetched_at").alias("fetched_us"), problem.alias("problem"),
                          F.when(problem.isNull(), F.col("html")).alias("html"))
    parsed = inputs.mapInArrow(page_pass.parse_batches, page_pass.PAGE_FIELDS_DDL)
    return parsed.withColumn("fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us")


def parsed_current(snapshots: DataFrame, kind: str | None = None) -> DataFrame:
    return parse_pages(current_pages(snapshots, kind))


# --- listing pages -------------------------------------------------------------

def actor_names(parsed: DataFrame) -> DataFrame:
    p = parsed.where(F.col("page_kind") == "listing")
    return p.select("page_id", F.posexplode("names").alias("_pos", "_name")).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("link_pos"),
        tx.ustrip(F.col("_name")).alias("name"))


def listing_range(parsed: DataFrame) -> DataFrame:
    p = parsed.where(F.col("page_kind") == "listing")
    return p.select("page_id", "range_text",
                    tx.listing_range_end(F.col("range_text")).alias("range_end"))


def cap_actors(parsed: DataFrame, limit: int = 250_000) -> DataFrame:
    """Names of the listing pages whose range ends within `limit`, in one pass over the pages."""
    end = tx.listing_range_end(F.col("range_text"))
    kept = parsed.where((F.col("page_kind") == "listing") & (end <= limit))
    return kept.select("page_id", end.alias("range_end"), F.posexplode("names").alias("_pos", "_name")).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("link_pos"),
        tx.ustrip(F.col("_name")).alias("name"), "range_end")


def actor_list(parsed: DataFrame, limit: int = 250_000) -> DataFrame:
    """Ranked actor names and slugs from the kept listing pages."""
    capped = stored(cap_actors(parsed, limit), "listed-actors")  # numbering reads its input twice
    ranked = dense_index(capped, ["range_end", "link_pos", "page_id"], "rank", start=1)
    return ranked.select("rank", "name", tx.actor_slug(F.col("name")).alias("slug"))


# --- profile pages -------------------------------------------------------------

def _complete(p: DataFrame) -> Column:
    return (F.col("bio_name").isNotNull() & F.coalesce("has_img", F.lit(False)) & F.col("picture").isNotNull()
            & F.col("bday_raw").isNotNull() & F.col("place_raw").isNotNull())


def actor_bios(parsed: DataFrame) -> DataFrame:
    p = parsed.where((F.col("page_kind") == "profile") & _complete(parsed))
    bday = tx.strip_label(F.col("bday_raw"), "Birthday: ")
    return p.select(
        "page_id", "url", "picture", tx.ustrip(F.col("bio_name")).alias("name"),
        bday.alias("birthday_raw"), tx.birth_date(bday).alias("birth_date"),
        tx.strip_label(F.col("place_raw"), "Birthplace: ").alias("birthplace"))


def field_labels(parsed: DataFrame) -> DataFrame:
    p = parsed.where((F.col("page_kind") == "profile") & F.col("bday_raw").isNotNull()
                     & F.col("place_raw").isNotNull())
    return p.select("page_id", tx.strip_label(F.col("bday_raw"), "Birthday: ").alias("birthday"),
                    tx.strip_label(F.col("place_raw"), "Birthplace: ").alias("birthplace"))


def table_rows(parsed: DataFrame, independent_tables: bool = False) -> DataFrame:
    """Film and TV table rows of complete profile pages, cells cleaned.

    TV rows count only on pages that also have a film table, unless
    `independent_tables` is set.
    """
    p = parsed.where((F.col("page_kind") == "profile") & _complete(parsed))
    tv_ok = F.lit(True) if independent_tables else F.col("movie_rows").isNotNull()
    tables = F.array(
        F.struct(F.lit("movie").alias("table_kind"), F.col("movie_rows").alias("rows")),
        F.struct(F.lit("tv").alias("table_kind"),
                 F.when(tv_ok, F.col("tv_rows")).alias("rows")))
    t = p.select("page_id", "url", tx.ustrip(F.col("bio_name")).alias("actor"),
                 F.explode(tables).alias("_t"))
    rows = t.select("page_id", "url", "actor", "_t.table_kind",
                    F.posexplode_outer("_t.rows").alias("_pos", "_cells")).where(
        F.col("_cells").isNotNull())
    return rows.select("page_id", "url", "actor", "table_kind",
                       (F.col("_pos") + 1).cast("int").alias("row_pos"),
                       F.transform("_cells", tx.clean_cell).alias("cells"))


def pad_cells(cells: Column) -> Column:
    return F.when(F.size(cells) == 5, F.array_insert(cells, 5, F.lit("-"))).otherwise(cells)


def compact_cells(padded: Column, actor: Column, keep_empty_cells: bool = False) -> Column:
    """Append the actor's name after dropping empty cells, which shifts later
    values left; `keep_empty_cells` keeps them so columns stay aligned."""
    kept = padded if keep_empty_cells else F.filter(padded, lambda x: x != "")
    return F.array_append(kept, actor)


def name_positional(values: Column) -> list[Column]:
    return [F.get(values, i).alias(n) for i, n in enumerate(CREDIT_NAMES)]


def credit_rows_of_pages(parsed: DataFrame, independent_tables: bool = False,
                         keep_empty_cells: bool = False) -> DataFrame:
    """Named credit rows (page_id, url, table_kind, row_pos, seven columns)."""
    rows = table_rows(parsed, independent_tables)
    values = compact_cells(pad_cells(F.col("cells")), F.col("actor"), keep_empty_cells)
    v = rows.select("page_id", "url", "table_kind", "row_pos", values.alias("_v"))
    return v.where(F.size("_v") <= 7).select("page_id", "url", "table_kind", "row_pos",
                                             *name_positional(F.col("_v")))


def union_credits(credits: DataFrame) -> DataFrame:
    """Film rows then TV rows per page, numbered by `seq` in that order."""
    order = F.when(F.col("table_kind") == "movie", 0).otherwise(1)
    withorder = stored(credits, "page-credits").withColumn("_kind_order", order)
    seq = dense_index(withorder, ["page_id", "_kind_order", "row_pos"], "seq")
    return seq.select("seq", "page_id", "table_kind", "row_pos", *CREDIT_NAMES)


# --- search pages --------------------------------------------------------------

def search_hits(parsed: DataFrame) -> DataFrame:
    p = parsed.where(F.col("page_kind") == "search")
    h = p.select("page_id", "query_title", "query_cast", "fetched_at",
                 F.posexplode("hits").alias("_pos", "_hit"))
    return h.select("page_id", (F.col("_pos") + 1).cast("int").alias("hit_rank"),
                    "query_title", "query_cast", tx.ustrip(F.col("_hit.hit_title")).alias("hit_title"),
                    F.col("_hit.title_id").alias("title_id"), "fetched_at")


# --- reviews pages -------------------------------------------------------------

def review_totals(parsed: DataFrame) -> DataFrame:
    p = parsed.where(F.col("page_kind") == "reviews")
    return p.select("page_id", tx.leading_int(F.col("advertised_text")).alias("advertised"),
                    F.col("loaded").cast("bigint").alias("loaded"))


def review_field_counts(parsed: DataFrame) -> DataFrame:
    p = parsed.where(F.col("page_kind") == "reviews")
    sizes = [F.size(c).cast("int") for c in ("r_titles", "r_contents", "r_authors", "r_dates")]
    return p.select("page_id", "url",
                    sizes[0].alias("n_titles"), sizes[1].alias("n_contents"),
                    sizes[2].alias("n_authors"), sizes[3].alias("n_dates"),
                    F.least(*sizes).alias("paired"),
                    ((sizes[0] == sizes[1]) & (sizes[1] == sizes[2]) & (sizes[2] == sizes[3]))
                    .alias("aligned"))


def reviews_of_pages(parsed: DataFrame, *also: str) -> DataFrame:
    """Review rows: the four page-wide lists paired by position, cut to the
    shortest (a missing author shifts later ones). `also` names further page
    columns to keep."""
    p = parsed.where(F.col("page_kind") == "reviews")
    n = F.least(*[F.size(c) for c in ("r_titles", "r_contents", "r_authors", "r_dates")])
    zipped = F.slice(F.arrays_zip("r_titles", "r_contents", "r_authors", "r_dates"), 1, n)
    z = p.select("page_id", "url", "movie_name", *also,
                 F.posexplode(F.when(n > 0, zipped)).alias("_pos", "_r"))
    return z.select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("review_pos"),
        tx.title_url(F.col("url")).alias("url"), "movie_name",
        tx.flatten_newlines(F.col("_r.r_titles")).alias("review_title"),
        tx.flatten_newlines(F.col("_r.r_contents")).alias("review_text"),
        F.col("_r.r_authors").alias("review_author"),
        tx.review_date(F.col("_r.r_dates")).alias("review_date"),
        F.col("_r.r_dates").alias("date_raw"), *also)


def own_reviews(parsed: DataFrame) -> DataFrame:
    """One row per review with the fields that stand inside it; what it lacks is null, never a neighbour's.

    `repaired` tells whether pairing the page-wide lists by position gives another row, or none.
    """
    p = parsed.where(F.col("page_kind") == "reviews").select(
        F.col("url").alias("page_url"), "r_titles", "r_contents", "r_authors", "r_dates", F.posexplode("r_own").alias("_pos", "_own"))
    lists = ("r_titles", "r_contents", "r_authors", "r_dates")
    paired = F.col("_pos") < F.least(*[F.size(c) for c in lists])
    moved = F.lit(False)
    for c in lists:
        moved = moved | ~F.get(c, F.col(f"_own.{c}")).eqNullSafe(F.get(c, F.col("_pos")))
    own = {c: F.get(c, F.col(f"_own.{c}")) for c in lists}
    return p.select("page_url", (F.col("_pos") + 1).cast("int").alias("review_pos"),
                    tx.flatten_newlines(own["r_titles"]).alias("review_title"), tx.flatten_newlines(own["r_contents"]).alias("review_text"),
                    own["r_authors"].alias("review_author"), tx.review_date(own["r_dates"]).alias("review_date"),
                    own["r_dates"].alias("date_raw"), (~paired | moved).alias("repaired"))


def credit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Credits that differ between two parsed crawls, per profile url and title.

    Only urls with a complete profile page in both crawls are compared, so a
    failed fetch removes nothing. Repeated credits count, their order does not.
    """
    urls = actor_bios(before).select("url").intersect(actor_bios(after).select("url"))
    order = F.struct(F.when(F.col("table_kind") == "movie", 0).otherwise(1).alias("kind"), "row_pos")

    def credits(parsed: DataFrame, old: int) -> DataFrame:
        return credit_rows_of_pages(parsed).select("url", "table_kind", *CREDIT_NAMES, F.lit(old).alias("old"),
                                                   F.struct(order.alias("at"), "tomatometer").alias("place"))
    both = credits(before, 1).unionByName(credits(after, 0)).join(urls, "url", "left_semi")
    old = F.col("old") == 1
    per_credit = both.groupBy("url", "table_kind", *CREDIT_NAMES).agg(
        F.count_if(old).alias("n_before"), F.count_if(~old).alias("n_after"),
        F.min(F.when(old, F.col("place"))).alias("first_before"), F.min(F.when(~old, F.col("place"))).alias("first_after"))
    per_title = per_credit.groupBy("url", "title").agg(
        F.sum("n_before").alias("credits_before"), F.sum("n_after").alias("credits_after"),
        F.max(F.col("n_before") != F.col("n_after")).alias("differs"),
        F.min_by("first_before.tomatometer", "first_before.at").alias("tomatometer_before"),
        F.min_by("first_after.tomatometer", "first_after.at").alias("tomatometer_after"))
    change = F.when(F.col("credits_before") == 0, "added").when(F.col("credits_after") == 0, "removed").otherwise("changed")
    return per_title.where("differs").select("url", "title", change.alias("change"), "credits_before", "credits_after",
                                             "tomatometer_before", "tomatometer_after")


# --- page outcomes -------------------------------------------------------------

def unused_pages(parsed: DataFrame) -> DataFrame:
    """Parsed snapshots that give no rows, with the reason: the fetch, a page that
    cannot be parsed, or a profile page that lacks a field."""
    reason = F.coalesce("problem", F.when(F.col("parse_error").isNotNull(), "unparsable"),
                        F.when((F.col("page_kind") == "profile") & ~_complete(parsed), "incomplete"))
    return parsed.select("page_id", "url", reason.alias("reject_reason")).where(F.col("reject_reason").isNotNull())


def rejected_pages(snapshots: DataFrame, parsed_profiles: DataFrame) -> DataFrame:
    """Every snapshot not used for extraction, with the first reason that applies."""
    current = (current_page_ids(snapshots).join(snapshots.select("page_id", "url"), "page_id")
               .select("url", F.col("page_id").alias("_current")))
    complete = actor_bios(parsed_profiles).select(F.col("page_id").alias("_complete"),
                                                  F.lit(True).alias("_ok"))
    s = (snapshots.select("page_id", "url", "page_kind", "status", F.col("html").isNull().alias("_nohtml"))
         .join(current, "url", "left")
         .join(complete, F.col("page_id") == F.col("_complete"), "left"))
    reason = (F.when(F.col("status") == 404, "not_found")
              .when(F.col("status").isNull() | (F.col("status") != 200), "failed")
              .when(F.col("_nohtml"), "empty")
              .when(F.col("page_id") != F.col("_current"), "superseded")
              .when((F.col("page_kind") == "profile") & F.col("_ok").isNull(), "incomplete"))
    return s.select("page_id", "url", reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull())


def fetch_history(snapshots: DataFrame) -> DataFrame:
    """Per url: fetch count, first and last fetch, last status and recovery."""
    ok = usable(F.col("status"), F.col("html"))
    order = F.struct("fetched_at", "page_id")
    g = snapshots.select("url", "page_kind", "status", "fetched_at", "page_id", ok.alias("_ok")) \
        .groupBy("url").agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by(F.struct("page_kind", "status"), order).alias("_last"),
            F.min_by("_ok", order).alias("_first_ok"),
            F.max("_ok").alias("usable"))
    return g.select("url", F.col("_last.page_kind").alias("page_kind"), "fetches",
                    "first_fetched_at", "last_fetched_at", F.col("_last.status").alias("last_status"),
                    "usable", (~F.col("_first_ok") & F.col("usable")).alias("recovered"))
