"""Native Column expressions for cleaning text fields.

All helpers return Column expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 texts that pandas' CSV reader turns into a missing value by default.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Python's str.isspace() set: Java's Unicode white space plus the four
# information separators U+001C..U+001F.
WS_CLASS = r"(?U)[\s\x{1c}-\x{1f}]"
_WS_RUN = r"[\s\x{1c}-\x{1f}]+"
_EDGE_WS = r"(?U)^" + _WS_RUN + r"|" + _WS_RUN + r"$"

# Helpfulness footer that export pages append to review bodies.  The two
# single-character gaps match anything but a line feed; (?U) makes \d match
# every Unicode decimal digit.
VOTE_FOOTER = (
    r"(?U)\d+ out of \d+ found this helpful[^\n] "
    r"Was this review helpful\? Sign in to vote[^\n] Permalink"
)

# Accented Latin letters folded one to one (lower-case, then upper-case).
FOLD_FROM = "áàâäãåçčéèêëíìîïñóòôöõøúùûüýÿšžłÁÀÂÄÃÅÇČÉÈÊËÍÌÎÏÑÓÒÔÖÕØÚÙÛÜÝŸŠŽŁ"
FOLD_TO = "aaaaaacceeeeiiiinoooooouuuuyyszlAAAAAACCEEEEIIIINOOOOOOUUUUYYSZL"
# Letters that fold to two letters.
FOLD_PAIRS = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ẞ", "SS"), ("Æ", "AE"), ("Œ", "OE"))

# Literal suffix of a reviews page address.
REVIEWS_SUFFIX = "/reviews/?ref_=tt_ql_urv"

PROFILE_PREFIX = "https://critics.example/celebrity/"


def is_missing(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """True when a text value is null or exactly one of the null tokens."""
    return c.isNull() | c.isin(*tokens)


def null_token_to_empty(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null or a null token becomes the empty string; other text unchanged."""
    return F.when(is_missing(c, tokens), F.lit("")).otherwise(c)


def null_token_to_null(c: Column) -> Column:
    """Empty text or a null token becomes null (how the CSV reader sees it)."""
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space, like str.strip()."""
    return F.regexp_replace(c, _EDGE_WS, "")


def delete_newlines(c: Column) -> Column:
    return F.regexp_replace(c, "\n", "")


def clean_cell(c: Column) -> Column:
    """Strip, delete line feeds without adding a space, strip again."""
    return ustrip(delete_newlines(ustrip(c)))


def strip_label(c: Column, label: str) -> Column:
    """Strip, delete newlines, delete the literal label, strip again."""
    return ustrip(F.replace(delete_newlines(ustrip(c)), F.lit(label), F.lit("")))


def first_item(c: Column, sep: str = ", ") -> Column:
    """Text before the first separator, or the whole text."""
    return F.substring_index(c, sep, 1)


def flatten_newlines(c: Column) -> Column:
    """Each line feed becomes one space."""
    return F.translate(c, "\n", " ")


def strip_vote_footer(c: Column) -> Column:
    """Replace each helpfulness footer by one space."""
    return F.regexp_replace(c, VOTE_FOOTER, " ")


def expand_negations(c: Column) -> Column:
    """Rewrite the ASCII n't as ' not' (can't becomes 'ca not')."""
    return F.replace(c, F.lit("n't"), F.lit(" not"))


def polarity_label(score: Column) -> Column:
    return (F.when(score >= 0.05, "positive")
            .when(score <= -0.05, "negative")
            .otherwise("neutral"))


def title_url(url: Column) -> Column:
    """Remove every literal reviews suffix; other addresses are unchanged."""
    return F.replace(url, F.lit(REVIEWS_SUFFIX), F.lit(""))


def actor_slug(name: Column) -> Column:
    """Lower-case, drop apostrophes; over two words keeps first_last."""
    base = F.replace(F.lower(name), F.lit("'"), F.lit(""))
    words = F.filter(F.split(base, WS_CLASS + "+"), lambda w: w != "")
    return F.when(F.size(words) > 2,
                  F.concat(words[0], F.lit("_"), F.element_at(words, -1))
                  ).otherwise(F.replace(base, F.lit(" "), F.lit("_")))


def fold_accents(c: Column) -> Column:
    out = F.translate(c, FOLD_FROM, FOLD_TO)
    for src, dst in FOLD_PAIRS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def profile_url(slug: Column) -> Column:
    return F.concat(F.lit(PROFILE_PREFIX), fold_accents(slug))


def collapse_spaces(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, " +", " "))


def review_date(raw: Column) -> Column:
    """'5 March 2021' to a date; anything else to null."""
    s = collapse_spaces(raw)
    return F.when(s.rlike(r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"),
                  F.try_to_date(s, "d MMMM yyyy"))


def birth_date(raw: Column) -> Column:
    """'Jul 9, 1956' to a date; anything else to null."""
    return F.when(raw.rlike(r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"),
                  F.try_to_date(raw, "MMM d, yyyy"))


def leading_int(text: Column) -> Column:
    """First white-space separated word, commas removed, as bigint or null."""
    word = F.split(ustrip(text), WS_CLASS + "+").getItem(0)
    return F.replace(word, F.lit(","), F.lit("")).try_cast("bigint")


def listing_range_end(text: Column) -> Column:
    """'1,001-1,050 of 9,000 names.' gives 1050."""
    first = F.split_part(text, F.lit(" "), F.lit(1))
    after = F.split_part(first, F.lit("-"), F.lit(2))
    return F.replace(after, F.lit(","), F.lit("")).try_cast("bigint")
