"""Jobs over the exported credit rows: cleaning, roll-up, CSV round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import credits as ops
from marquee.plans import sqltext as q
from marquee.session import fresh_work_path, stored
from marquee.sources import csv as csvio
from marquee.sources.tables import CREDIT_TEXT_COLUMNS, read_table


def _credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "credit_rows")


def titles_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The titles table as a DataFrame (no files written)."""
    return ops.build_titles(_credits(spark, base_dir))


def write_titles(titles: DataFrame, out_dir: str) -> DataFrame:
    """Store titles as Parquet and as headed CSV with a leading 0-based index.

    Returns the stored table, read back, so later steps start from the file
    rather than re-running the roll-up.
    """
    table = f"{out_dir}/titles"
    titles.write.parquet(table)
    stored = titles.sparkSession.read.parquet(table)
    csvio.write_csv_with_index_column(stored, f"{out_dir}/titles_csv", "id",
                                      [c for c in ops.TITLE_COLUMNS if c != "id"])
    return stored


def build_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit rows → one row per title release, written as table and CSV."""
    return write_titles(titles_table(spark, base_dir), fresh_work_path(spark, "titles"))


BUILD_TITLES_SQL = q.TITLES


def dedup_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dedup_credits(ops.normalize_credits(_credits(spark, base_dir)))


DEDUP_CREDITS_SQL = q.DEDUPED_CREDITS


def group_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.group_credits(dedup_credits(spark, base_dir))


GROUP_CREDITS_SQL = f"""
SELECT title, tomatometer, box_office,
       string_agg(cast_name, ', ' ORDER BY src_ord) AS cast_names,
       string_agg(audience_score, ', ' ORDER BY src_ord) AS audience_scores,
       string_agg(character_name, ', ' ORDER BY src_ord) AS character_names,
       string_agg(year, ', ' ORDER BY src_ord) AS years,
       count(*) AS n_rows
FROM ({q.DEDUPED_CREDITS}) GROUP BY title, tomatometer, box_office"""


def first_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.first_values(group_credits(spark, base_dir))


FIRST_VALUES_SQL = f"""
SELECT title, tomatometer, box_office,
       split_part(tomatometer, ', ', 1) AS tomatometer_first,
       split_part(audience_scores, ', ', 1) AS audience_score_first,
       split_part(box_office, ', ', 1) AS box_office_first,
       split_part(years, ', ', 1) AS year_first
FROM ({GROUP_CREDITS_SQL})"""


def sort_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sort_titles(_credits(spark, base_dir))


SORT_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY title, tomatometer, box_office) - 1 AS pos,
       title, tomatometer, box_office
FROM (SELECT DISTINCT title, tomatometer, box_office FROM ({q.NORMALIZED_CREDITS}))"""


def cast_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.cast_by_title(_credits(spark, base_dir))


CAST_BY_TITLE_SQL = f"""
SELECT title, string_agg(cast_name, ', ' ORDER BY src_ord) AS cast_list, count(*) AS n_credits
FROM ({q.NORMALIZED_CREDITS}) GROUP BY title"""


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.head_rows(_credits(spark, base_dir))


HEAD_ROWS_SQL = "SELECT * FROM credit_rows ORDER BY src_ord LIMIT 5"


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sample_rows(titles_table(spark, base_dir))


def non_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.non_null_counts(_credits(spark, base_dir))


NON_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL) AS non_null, "
     "(SELECT count(*) FROM credit_rows) AS rows FROM credit_rows"
     for c in ("src_ord", "row_index")]
    + [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {q.missing(c)}) AS non_null, "
       "(SELECT count(*) FROM credit_rows) AS rows FROM credit_rows"
       for c in ("source_file", *CREDIT_TEXT_COLUMNS)])


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rename_columns(ops.as_export_headers(_credits(spark, base_dir)))


RENAME_COLUMNS_SQL = """
SELECT src_ord, row_index AS "Id", tomatometer AS "Tomatometer",
       audience_score AS "Audience_Score", title AS "Title", character_name AS "Character",
       box_office AS "Box_Office", year AS "Year", cast_name AS "Cast"
FROM credit_rows"""


def drop_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.drop_index(_credits(spark, base_dir))


DROP_INDEX_SQL = ("SELECT src_ord, " + ", ".join(CREDIT_TEXT_COLUMNS) + " FROM credit_rows")


def fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.fill_nulls(_credits(spark, base_dir))


FILL_NULLS_SQL = ("SELECT src_ord, " + ", ".join(f"coalesce({c}, '') AS {c}" for c in CREDIT_TEXT_COLUMNS)
                  + " FROM credit_rows")


def filter_crew_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.filter_crew_roles(ops.fill_nulls(_credits(spark, base_dir)))


FILTER_CREW_ROLES_SQL = (f"SELECT * FROM ({FILL_NULLS_SQL}) WHERE NOT ("
                         + " OR ".join(f"contains(character_name, '{t}')" for t in ops.CREW_TERMS)
                         + ")")


def title_crew(spark: SparkSession, base_dir: str, roles: Sequence[str] = ops.CREW_ROLES,
               exact: bool = False) -> DataFrame:
    """Directors, producers and other crew of each title release, which the acting-role filter drops."""
    return ops.title_crew(_credits(spark, base_dir), roles, exact)


TITLE_CREW_SQL = f"""
SELECT title, tomatometer, box_office, role, list(cast_name ORDER BY pos) AS names FROM (
  SELECT title, tomatometer, box_office, role, cast_name, min(src_ord) AS pos
  FROM ({q.NORMALIZED_CREDITS}), (SELECT unnest([{", ".join(f"'{r}'" for r in ops.CREW_ROLES)}]) AS role)
  WHERE contains(character_name, role) AND cast_name <> '' GROUP BY ALL)
GROUP BY title, tomatometer, box_office, role"""


def title_cast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title's distinct cast, number of releases and first-listed lead, whatever its scores."""
    return ops.title_cast(_credits(spark, base_dir))


TITLE_CAST_REPORT_SQL = f"""
WITH n AS ({q.NORMALIZED_CREDITS}),
first AS (SELECT title, cast_name, min(src_ord) AS pos FROM n GROUP BY ALL),
cast_lists AS (SELECT title, coalesce(list(cast_name ORDER BY pos) FILTER (WHERE cast_name <> ''), []) AS cast_names
               FROM first GROUP BY title)
SELECT title, cast_names, len(cast_names) AS actors, releases, lead
FROM cast_lists JOIN (SELECT title, count(DISTINCT (tomatometer, box_office)) AS releases,
                             split_part(arg_min(cast_name, src_ord), ', ', 1) AS lead
                      FROM n GROUP BY title) USING (title)"""


def actor_title_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.actor_title_counts(_credits(spark, base_dir))


ACTOR_TITLE_COUNTS_SQL = f"""
SELECT cast_name, count(*) AS credits,
       count(DISTINCT (title, tomatometer, box_office)) AS titles,
       arg_min(title, src_ord) AS first_title
FROM ({q.NORMALIZED_CREDITS}) WHERE cast_name <> '' GROUP BY cast_name"""


def validate_credit_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag every credit row; store clean rows unchanged and the others with their reason.

    `clean` and `quarantine` in `out_dir` are the two tables.
    """
    out = out_dir or fresh_work_path(spark, "validated_credits")
    flagged = stored(ops.flag_credit_rows(_credits(spark, base_dir)), "flagged-credits")
    flagged.where("valid").drop("valid", "reason").write.parquet(f"{out}/clean")
    flagged.where("not valid").drop("valid").write.parquet(f"{out}/quarantine")
    return flagged.select("src_ord", "valid", "reason")


VALIDATE_CREDIT_ROWS_SQL = f"""
SELECT src_ord, reason IS NULL AS valid, reason FROM (
  SELECT src_ord,
    CASE WHEN {q.missing('cast_name')} AND NOT {q.missing('year')}
              AND regexp_matches(year, '\\p{{L}}') THEN 'shifted'
         WHEN {q.missing('title')} OR regexp_matches(title, '^[\\s\\x{{a0}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+$')
              THEN 'no_title' END AS reason
  FROM credit_rows)"""


def union_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.union_shards(_credits(spark, base_dir))


UNION_SHARDS_SQL = """
SELECT source_file, row_index,
       row_number() OVER (ORDER BY source_file, row_index, src_ord) - 1 AS global_pos, src_ord
FROM credit_rows"""


def lead_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.lead_cast(titles_table(spark, base_dir))


LEAD_CAST_SQL = f"SELECT id, title, split_part(cast_name, ', ', 1) AS lead_cast FROM ({q.TITLES})"


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write credit rows as headed CSV, then scan them back with the schema."""
    path = fresh_work_path(spark, "credit_csv")
    csvio.write_csv(_credits(spark, base_dir), path)
    return csvio.csv_scan(spark, path)


CSV_SCAN_SQL = ("SELECT src_ord, source_file, row_index, "
                + ", ".join(f"CASE WHEN {q.missing(c)} THEN NULL ELSE {c} END AS {c}"
                            for c in CREDIT_TEXT_COLUMNS) + " FROM credit_rows")


def worklist_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the titles CSV, then read title and cast back as raw text."""
    out = fresh_work_path(spark, "worklist")
    write_titles(titles_table(spark, base_dir), out)
    return csvio.worklist_scan(spark, f"{out}/titles_csv")


WORKLIST_SCAN_SQL = f"SELECT id, title, cast_name, split_part(cast_name, ', ', 1) AS lead_cast FROM ({q.TITLES})"


def csv_sink_indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write credit rows with a dense 0-based index in export order."""
    path = fresh_work_path(spark, "credits_indexed")
    csvio.write_csv_indexed(_credits(spark, base_dir), path, ["src_ord"],
                            list(CREDIT_TEXT_COLUMNS), start=0)
    return csvio.read_indexed_credits(spark, path)


CSV_SINK_INDEXED_SQL = ("SELECT row_number() OVER (ORDER BY src_ord) - 1 AS idx, "
                        + ", ".join(f"coalesce({c}, '') AS {c}" for c in CREDIT_TEXT_COLUMNS)
                        + " FROM credit_rows")


def link_title_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The film that each title release belongs to, whatever its scores and spelling."""
    return ops.link_releases(titles_table(spark, base_dir))


# Unicode white space spelled out for RE2, whose \\s is ASCII only.
_WHITE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
LINK_TITLE_RELEASES_SQL = f"""
WITH k AS (SELECT id, trim(regexp_replace(lower(title), '{_WHITE}', ' ', 'g')) AS name,
                  nullif(regexp_extract(year, '[0-9][0-9][0-9][0-9]'), '') AS start FROM ({q.TITLES}))
SELECT id, min(id) OVER w AS film_id, count(*) OVER w AS releases
FROM k WINDOW w AS (PARTITION BY name, start, CASE WHEN name = '' THEN id END)"""


def grouping_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """What other null tokens and keys would do to the titles table."""
    return ops.grouping_effect(_credits(spark, base_dir))


def _grouping_sql(g: ops.Grouping) -> str:
    tokens = ", ".join(f"'{t}'" for t in g.null_tokens)
    rows = ", ".join(f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN '' ELSE {c} END AS {c}" for c in CREDIT_TEXT_COLUMNS)
    return f"""
SELECT '{g.name}' AS setting, coalesce(sum(n), 0) AS kept, (SELECT count(*) FROM credit_rows) - coalesce(sum(n), 0) AS dropped,
       count(*) AS titles, coalesce(max(n), 0) AS largest
FROM (SELECT count(*) AS n FROM (SELECT * FROM (SELECT src_ord, {rows} FROM credit_rows)
      QUALIFY row_number() OVER (PARTITION BY {", ".join(g.dedup_key)} ORDER BY src_ord) = 1)
      GROUP BY {", ".join(g.release_key)})"""


GROUPING_EFFECT_SQL = " UNION ALL ".join(map(_grouping_sql, ops.GROUPINGS))


def box_office_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box office of all films by the year they start, each film counted once."""
    return ops.box_office_by_year(stored(titles_table(spark, base_dir), "titles"))


BOX_OFFICE_BY_YEAR_SQL = f"""
SELECT year, count(*) AS films, count(dollars) AS earning_films, coalesce(sum(dollars), 0) AS box_office FROM (
  SELECT film_id, nullif(regexp_extract(t.year, '[0-9][0-9][0-9][0-9]'), '')::INT AS year,
         max(CASE WHEN regexp_full_match(t.box_office, '[$][0-9]+([.][0-9]+)?[KMB]') THEN floor(
               regexp_extract(t.box_office, '[0-9.]+')::DECIMAL(28, 9)
               * CASE right(t.box_office, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1000000000 END)::BIGINT END) AS dollars
  FROM ({LINK_TITLE_RELEASES_SQL}) JOIN ({q.TITLES}) t USING (id) GROUP BY 1, 2)
GROUP BY year"""


def actor_separation(spark: SparkSession, base_dir: str, start: str | None = None) -> DataFrame:
    """How many shared titles lie between a chosen actor and every other one."""
    return ops.actor_distances(_credits(spark, base_dir), start)


def score_drift_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose critics score or box office differs between export rows.

    Such titles split into several title releases in the roll-up; the report
    lists how many releases, scores and box-office values each title has.
    """
    return ops.score_drift(_credits(spark, base_dir))


SCORE_DRIFT_TITLES_SQL = f"""
SELECT title, count(DISTINCT (tomatometer, box_office)) AS releases,
       count(DISTINCT tomatometer) AS tomatometers, count(DISTINCT box_office) AS box_offices,
       count(*) AS credits
FROM ({q.NORMALIZED_CREDITS}) GROUP BY title
HAVING count(DISTINCT (tomatometer, box_office)) > 1"""
