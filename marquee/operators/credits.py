"""Credit-row operators: cleaning, de-duplication and the per-title roll-up.

Export order is the `src_ord` column; every "first" below means smallest
`src_ord`, never physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import (
    NULL_TOKENS, WS_CLASS, first_item, is_missing, null_token_to_empty)
from marquee.operators.indexing import dense_index
from marquee.session import stored
from marquee.sources.tables import CREDIT_TEXT_COLUMNS

CREDIT_COLUMNS = ("src_ord", *CREDIT_TEXT_COLUMNS)
DEDUP_KEY = ("cast_name", "title", "tomatometer", "box_office")
RELEASE_KEY = ("title", "tomatometer", "box_office")
# Role terms that mark crew credits rather than acting parts.
CREW_TERMS = ("Director", "Music Performer", "Screenwriter", "Producer",
              "Cinematographer", "Production", "Writer")
# Roles that the crew report lists.
CREW_ROLES = ("Director", "Guest", "Music Performer", "Screenwriter", "Producer")
TITLE_COLUMNS = ("id", "title", "cast_name", "tomatometer", "audience_score",
                 "character_name", "box_office", "year")


def fill_nulls(credits: DataFrame) -> DataFrame:
    """Null text becomes ''; null-like tokens such as 'NA' stay text."""
    return credits.select(
        "src_ord", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CREDIT_TEXT_COLUMNS])


def normalize_credits(credits: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Null and the null tokens (by default 19) become '' in the seven text columns."""
    return credits.select(
        "src_ord", *[null_token_to_empty(F.col(c), null_tokens).alias(c) for c in CREDIT_TEXT_COLUMNS])


def dedup_credits(normalized: DataFrame, keys: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """Keep the first row per value of the keys.

    `min` over a struct led by `src_ord` picks the earliest row and allows
    map-side partial aggregation, so repeated rows collapse before the
    shuffle; the key includes the actor, which spreads heavy titles.
    """
    first = F.min(F.struct(*[c for c in CREDIT_COLUMNS if c not in keys]))
    return normalized.groupBy(*keys).agg(first.alias("_f")).select(
        *[c if c in keys else F.col(f"_f.{c}").alias(c) for c in CREDIT_COLUMNS])


def _ordered_join(sorted_items: Column, field: str, sep: str = ", ") -> Column:
    return F.array_join(F.transform(sorted_items, lambda x: x[field]), sep)


# Export positions per slice of a group's ordered list (see `ordered_lists`).
SLICE_POSITIONS = 1 << 20


def ordered_lists(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  firsts: Sequence[str] = (), sep: str = ", ",
                  slice_positions: int = SLICE_POSITIONS) -> DataFrame:
    """Per group of `keys`: each of `values` joined with `sep` in src_ord order,
    the row count, and the first row's `firsts` (as struct `_first`).

    A group is cut into slices of consecutive export positions.  Each slice
    is sorted and joined by its own task (map-side partial collection first),
    and the second step only concatenates the slices' strings in slice order,
    so a group holding a large share of all rows is never sorted by one task.
    """
    keys, values = list(keys), list(values)
    piece = F.floor(F.col("src_ord") / F.lit(slice_positions)).alias("_slice")
    first = F.min(F.struct("src_ord", *firsts)).alias("_first")
    s1 = df.groupBy(*keys, piece).agg(
        F.array_sort(F.collect_list(F.struct("src_ord", *values))).alias("_items"), first)
    s1 = s1.select(*keys, "_slice", "_first", F.size("_items").alias("_n"),
                   *[_ordered_join(F.col("_items"), v, sep).alias(v) for v in values])
    s2 = s1.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_slice", *values))).alias("_parts"),
        F.sum("_n").cast("bigint").alias("n_rows"), F.min("_first").alias("_first"))
    return s2.select(*keys, "n_rows", "_first",
                     *[_ordered_join(F.col("_parts"), v, sep).alias(v) for v in values])


def group_credits(deduped: DataFrame) -> DataFrame:
    """Per title release, the values of each column joined in export order."""
    g = ordered_lists(deduped, RELEASE_KEY,
                      ["cast_name", "audience_score", "character_name", "year"])
    return g.select(*RELEASE_KEY, F.col("cast_name").alias("cast_names"),
                    F.col("audience_score").alias("audience_scores"),
                    F.col("character_name").alias("character_names"),
                    F.col("year").alias("years"), "n_rows")


def first_values(grouped: DataFrame) -> DataFrame:
    """Cut scores, box office and year to their first ', '-separated value."""
    return grouped.select(
        *RELEASE_KEY,
        first_item(F.col("tomatometer")).alias("tomatometer_first"),
        first_item(F.col("audience_scores")).alias("audience_score_first"),
        first_item(F.col("box_office")).alias("box_office_first"),
        first_item(F.col("years")).alias("year_first"))


def roll_up_titles(deduped: DataFrame, keys: Sequence[str] = RELEASE_KEY) -> DataFrame:
    """One row per title release with ordered cast and characters, no id yet.

    Only the cast and character lists are collected; other values come from the
    first row by a `min` over a struct, which combines map-side.
    """
    lists = [c for c in ("cast_name", "character_name") if c not in keys]
    firsts = [c for c in CREDIT_TEXT_COLUMNS if c not in (*keys, *lists)]
    g = ordered_lists(deduped, keys, lists, firsts=firsts)
    return g.select(*[first_item(F.col(f"_first.{c}")).alias(c) if c in firsts else c for c in TITLE_COLUMNS if c != "id"])


def build_titles(credits: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS, dedup_key: Sequence[str] = DEDUP_KEY,
                 release_key: Sequence[str] = RELEASE_KEY) -> DataFrame:
    """Credit rows to the titles table: one row per title release.

    `null_tokens` are the texts that count as missing, `dedup_key` the columns
    in which repeated credits are equal, and `release_key` those that make a
    release. `id` follows the release keys sorted as uncut strings (binary
    order); tomatometer and box office are cut to their first value after
    sorting.
    """
    deduped = dedup_credits(normalize_credits(credits, null_tokens), dedup_key)
    indexed = dense_index(roll_up_titles(deduped, release_key), list(release_key), "id")
    return indexed.select(*[first_item(F.col(c)).alias(c) if c in ("tomatometer", "box_office") else c for c in TITLE_COLUMNS])


class Grouping(NamedTuple):
    """How credits become titles; see `build_titles`."""

    name: str
    null_tokens: Sequence[str] = NULL_TOKENS
    dedup_key: Sequence[str] = DEDUP_KEY
    release_key: Sequence[str] = RELEASE_KEY


GROUPINGS = (Grouping("standard"), Grouping("empty_only", null_tokens=("",)),
             Grouping("with_role", dedup_key=(*DEDUP_KEY, "character_name")),
             Grouping("with_year", dedup_key=(*DEDUP_KEY, "year"), release_key=(*RELEASE_KEY, "year")),
             Grouping("title_only", dedup_key=("cast_name", "title"), release_key=("title",)))


def grouping_effect(credits: DataFrame, groupings: Sequence[Grouping] = GROUPINGS) -> DataFrame:
    """Per grouping: the credits kept and dropped as repeats, the titles, and the credits of the largest."""
    def counts(g: Grouping) -> DataFrame:
        kept = dedup_credits(normalize_credits(credits, g.null_tokens), g.dedup_key)
        sizes = kept.groupBy(*g.release_key).agg(F.count(F.lit(1)).alias("n"))
        return sizes.agg(F.lit(g.name).alias("setting"), F.coalesce(F.sum("n"), F.lit(0)).alias("kept"),
                         F.count(F.lit(1)).alias("titles"), F.coalesce(F.max("n"), F.lit(0)).alias("largest"))
    rows = reduce(DataFrame.unionByName, map(counts, groupings))
    total = credits.count()
    return rows.select("setting", "kept", (F.lit(total) - F.col("kept")).alias("dropped"), "titles", "largest")


def dollars(box_office: Column) -> Column:
    """A figure such as '$12.3M' in whole dollars; anything else is null."""
    number = F.regexp_extract(box_office, r"^\$([0-9]+(?:\.[0-9]+)?)[KMB]\z", 1).try_cast("decimal(28,9)")
    unit = F.right(box_office, F.lit(1))
    times = F.when(unit == "K", 1_000).when(unit == "M", 1_000_000).otherwise(1_000_000_000)
    return F.floor(number * times).cast("bigint")


def box_office_by_year(titles: DataFrame) -> DataFrame:
    """Films, films with a box office and its sum per start year; a film counts once, with its largest figure."""
    films = (link_releases(titles).join(titles.select("id", start_year(F.col("year")).cast("int").alias("year"), "box_office"), "id")
             .groupBy("film_id", "year").agg(F.max(dollars(F.col("box_office"))).alias("dollars")))
    return films.groupBy("year").agg(F.count(F.lit(1)).alias("films"), F.count("dollars").alias("earning_films"),
                                     F.coalesce(F.sum("dollars"), F.lit(0)).alias("box_office"))


def actor_distances(credits: DataFrame, start: str | None = None) -> DataFrame:
    """How many shared title releases lie between one actor and every other.

    `start` is by default the actor with the most releases. Each step goes from
    the actors reached last to their releases and on to the cast of those, and
    looks at every release once. Actors out of reach have no distance.
    """
    named = normalize_credits(credits).where((F.col("title") != "") & (F.col("cast_name") != ""))
    casts = stored(named.select(*RELEASE_KEY, "cast_name").distinct(), "casts")
    actors = stored(casts.groupBy("cast_name").agg(F.count(F.lit(1)).alias("titles")), "actors")
    if start is None:
        first = actors.orderBy(F.desc("titles"), "cast_name").first()
        start = first["cast_name"] if first else ""
    reached = actors.where(F.col("cast_name") == start).select("cast_name", F.lit(0).alias("distance"))
    newest, open_casts, distance = reached, casts, 0
    while True:
        distance += 1
        seen = open_casts.join(newest, "cast_name", "left_semi").select(*RELEASE_KEY).distinct()
        met = open_casts.join(seen, list(RELEASE_KEY)).select("cast_name").distinct()
        newest = stored(met.join(reached, "cast_name", "left_anti").select("cast_name", F.lit(distance).alias("distance")), "reached")
        if newest.isEmpty():
            break
        open_casts = stored(open_casts.join(seen, list(RELEASE_KEY), "left_anti"), "open-casts")
        reached = reached.union(newest)
    return actors.join(reached, "cast_name", "left").select("cast_name", "distance", "titles")


def sort_titles(credits: DataFrame) -> DataFrame:
    """Distinct release keys with their 0-based sorted position."""
    keys = normalize_credits(credits).select(*RELEASE_KEY).distinct()
    return dense_index(keys, list(RELEASE_KEY), "pos").select("pos", *RELEASE_KEY)


def cast_by_title(credits: DataFrame, separator: str = ", ") -> DataFrame:
    """Whole cast of each title (title alone is the key), in export order."""
    g = ordered_lists(normalize_credits(credits), ["title"], ["cast_name"], sep=separator)
    return g.select("title", F.col("cast_name").alias("cast_list"),
                    F.col("n_rows").alias("n_credits"))


def head_rows(credits: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest rows in export order (a top-k, not a full sort)."""
    return credits.orderBy("src_ord").limit(n)


def sample_rows(titles: DataFrame, n: int = 50, seed: int = 17) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of the id."""
    return titles.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(n)


def non_null_counts(credits: DataFrame) -> DataFrame:
    """Per column, the values that are neither null nor a null token."""
    text = {f.name for f in credits.schema.fields if isinstance(f.dataType, T.StringType)}
    names = [f.name for f in credits.schema.fields]
    aggs = [F.count(F.when(~is_missing(F.col(c)) if c in text else F.col(c).isNotNull(),
                           F.lit(1))).alias(c) for c in names]
    totals = credits.agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    return totals.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, non_null)",
                             "_rows as rows")


def rename_columns(exported: DataFrame) -> DataFrame:
    """Export headers to engine headers: blank → Id, spaces → underscores."""
    return exported.withColumnsRenamed(
        {"": "Id", "Audience Score": "Audience_Score", "Box Office": "Box_Office"})


def as_export_headers(credits: DataFrame) -> DataFrame:
    """Present credit rows under the export file's headers."""
    return credits.select(
        "src_ord", F.col("row_index").alias(""), F.col("tomatometer").alias("Tomatometer"),
        F.col("audience_score").alias("Audience Score"), F.col("title").alias("Title"),
        F.col("character_name").alias("Character"), F.col("box_office").alias("Box Office"),
        F.col("year").alias("Year"), F.col("cast_name").alias("Cast"))


def drop_index(credits: DataFrame) -> DataFrame:
    return credits.select(*CREDIT_COLUMNS)


def has_role(role: str | Column, exact: bool = False) -> Column:
    """Whether a row's character contains the role's text or, if exact, equals it (case-sensitive)."""
    character = F.coalesce(F.col("character_name"), F.lit(""))
    return character == role if exact else character.contains(role)


def filter_crew_roles(filled: DataFrame, terms: Sequence[str] = CREW_TERMS, exact: bool = False,
                      inverse: bool = False) -> DataFrame:
    """Drop rows whose character has any of the terms; `inverse` keeps those rows instead."""
    crew = F.lit(False)
    for t in terms:
        crew = crew | has_role(t, exact)
    return filled.where(crew if inverse else ~crew)


def names_in_order(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Per group of `keys`, the distinct non-empty cast names as a list in export order.

    Repeated names collapse map-side before a group's names are gathered.
    """
    first = rows.groupBy(*keys, "cast_name").agg(F.min("src_ord").alias("_at"))
    named = F.when(F.col("cast_name") != "", F.struct("_at", "cast_name"))
    lists = first.groupBy(*keys).agg(F.array_sort(F.collect_list(named)).alias("_names"))
    return lists.select(*keys, F.transform("_names", lambda n: n["cast_name"]).alias(name))


def title_crew(credits: DataFrame, roles: Sequence[str] = CREW_ROLES, exact: bool = False) -> DataFrame:
    """Per title release and role, the people credited with it, in export order.

    Nothing is de-duplicated first, so an actor's second role under a title counts.
    """
    named = normalize_credits(credits).where(F.col("cast_name") != "")
    held = F.array_compact(F.array(*[F.when(has_role(r, exact), F.lit(r)) for r in roles]))
    return names_in_order(named.withColumn("role", F.explode(held)), [*RELEASE_KEY, "role"], "names")


def title_cast(credits: DataFrame) -> DataFrame:
    """Per title alone: its distinct cast in export order, its releases and its first-listed lead."""
    n = normalize_credits(credits)
    facts = n.groupBy(*RELEASE_KEY).agg(F.min(F.struct("src_ord", "cast_name")).alias("_lead"))
    facts = facts.groupBy("title").agg(F.count(F.lit(1)).alias("releases"), F.min("_lead").alias("_lead"))
    return names_in_order(n, ["title"], "cast_names").join(facts, "title").select(
        "title", "cast_names", F.size("cast_names").cast("bigint").alias("actors"), "releases",
        first_item(F.col("_lead.cast_name")).alias("lead"))


def actor_title_counts(credits: DataFrame) -> DataFrame:
    """Rows and distinct title releases per actor, with the earliest title."""
    n = normalize_credits(credits).where(F.col("cast_name") != "")
    return n.groupBy("cast_name").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("title", "tomatometer", "box_office").alias("titles"),
        F.min_by("title", "src_ord").alias("first_title"))


def credit_row_reason(credits: DataFrame) -> Column:
    """Why a credit row is quarantined, or null for a clean row."""
    shifted = (is_missing(F.col("cast_name")) & ~is_missing(F.col("year"))
               & F.col("year").rlike(r"\p{L}"))
    no_title = is_missing(F.col("title")) | F.col("title").rlike("^" + WS_CLASS + "+$")
    return F.when(shifted, "shifted").when(no_title, "no_title")


def flag_credit_rows(credits: DataFrame) -> DataFrame:
    """Every credit row with `reason` (null when clean) and `valid`."""
    return (credits.withColumn("reason", credit_row_reason(credits))
            .withColumn("valid", F.col("reason").isNull()))


def union_shards(credits: DataFrame) -> DataFrame:
    """Global position from (source_file, row_index, src_ord)."""
    rows = credits.select("source_file", "row_index", "src_ord")
    return dense_index(rows, ["source_file", "row_index", "src_ord"], "global_pos").select(
        "source_file", "row_index", "global_pos", "src_ord")


def lead_cast(titles: DataFrame) -> DataFrame:
    """Title and its first-listed actor: the review crawl's work list."""
    return titles.select("id", "title", first_item(F.col("cast_name")).alias("lead_cast"))


def name_key(title: Column) -> Column:
    """A title in lower case with single spaces, so that spelling variants are equal."""
    return F.trim(F.regexp_replace(F.lower(title), WS_CLASS + "+", " "))


def start_year(year: Column) -> Column:
    """The first four digits in a row, or null."""
    return F.nullif(F.regexp_extract(year, "[0-9]{4}", 0), F.lit(""))


def link_releases(titles: DataFrame, keys: Sequence[Column] | None = None) -> DataFrame:
    """Each title release (id) with its film: the releases whose `keys` are all equal.

    The keys are by default the name and the start year; null equals only null.
    film_id is the smallest id of the film and releases their number. A release
    without a name is a film of its own.
    """
    keys = [name_key(F.col("title")), start_year(F.col("year"))] if keys is None else list(keys)
    named = titles.select("id", F.when(name_key(F.col("title")) != "", F.struct(*[
        k.alias(f"k{i}") for i, k in enumerate(keys)])).alias("film"))
    # A text with a mark for nulls makes the join a plain equality, also for releases without a name.
    named = named.select("id", F.coalesce(F.to_json("film", {"ignoreNullFields": "false"}), F.col("id").cast("string")).alias("film"))
    films = named.groupBy("film").agg(F.min("id").alias("film_id"), F.count(F.lit(1)).alias("releases"))
    return named.join(films, "film").select("id", "film_id", "releases")


def percent(score: Column) -> Column:
    """A score such as '91%' as a number; anything else is null."""
    return F.when(score.rlike("^[0-9]{1,3}%\\z"), F.rtrim(score, F.lit("%")).try_cast("int"))


def score_drift(credits: DataFrame) -> DataFrame:
    """Per title with more than one (tomatometer, box_office): the counts of
    releases, distinct scores, distinct box-office values and credit rows."""
    n = normalize_credits(credits)
    g = n.groupBy("title").agg(
        F.count_distinct("tomatometer", "box_office").alias("releases"),
        F.count_distinct("tomatometer").alias("tomatometers"),
        F.count_distinct("box_office").alias("box_offices"),
        F.count(F.lit(1)).alias("credits"))
    return g.where(F.col("releases") > 1)
