"""Shared fragments of the DuckDB SQL that states what the jobs return."""

from __future__ import annotations

from marquee.functions.text import NULL_TOKENS

NULL_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({NULL_TOKEN_LIST}))"


def empty_if_missing(col: str) -> str:
    return f"CASE WHEN {missing(col)} THEN '' ELSE {col} END"


CREDIT_TEXT = ("tomatometer", "audience_score", "title", "character_name",
               "box_office", "year", "cast_name")

NORMALIZED_CREDITS = (
    "SELECT src_ord, "
    + ", ".join(f"{empty_if_missing(c)} AS {c}" for c in CREDIT_TEXT)
    + " FROM credit_rows")

DEDUPED_CREDITS = (
    f"SELECT * FROM ({NORMALIZED_CREDITS}) QUALIFY row_number() OVER "
    "(PARTITION BY cast_name, title, tomatometer, box_office ORDER BY src_ord) = 1")

# The titles table: one row per (title, tomatometer, box_office).
TITLES = f"""
WITH g AS (
  SELECT title, tomatometer, box_office,
         string_agg(cast_name, ', ' ORDER BY src_ord) AS cast_name,
         string_agg(character_name, ', ' ORDER BY src_ord) AS character_name,
         arg_min(audience_score, src_ord) AS audience_score,
         arg_min(year, src_ord) AS year
  FROM ({DEDUPED_CREDITS}) GROUP BY title, tomatometer, box_office)
SELECT row_number() OVER (ORDER BY title, tomatometer, box_office) - 1 AS id,
       title, cast_name, split_part(tomatometer, ', ', 1) AS tomatometer,
       split_part(audience_score, ', ', 1) AS audience_score, character_name,
       split_part(box_office, ', ', 1) AS box_office, split_part(year, ', ', 1) AS year
FROM g"""
