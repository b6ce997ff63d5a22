"""Line-first text cleaning: judge lines, drop the bad ones, then judge the text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE_CLASS, bind, spare_names, words

WINDOW = 5

# Phrases of site furniture in English, German, French and Spanish; a line that holds one says nothing of its own.
BOILERPLATE = (
    "all rights reserved", "accept all cookies", "cookie policy", "cookie settings", "enable javascript", "privacy policy",
    "skip to content", "terms of service", "terms of use",
    "alle rechte vorbehalten", "alle cookies akzeptieren", "cookie-richtlinie", "cookie-einstellungen", "javascript aktivieren",
    "datenschutzerklärung", "zum inhalt springen", "nutzungsbedingungen",
    "tous droits réservés", "accepter tous les cookies", "politique de cookies", "gérer les cookies", "activer javascript",
    "politique de confidentialité", "aller au contenu", "conditions d'utilisation",
    "todos los derechos reservados", "aceptar todas las cookies", "política de cookies", "configuración de cookies",
    "habilitar javascript", "política de privacidad", "saltar al contenido", "condiciones de uso")

# Marks between the entries of a menu.
MENU_MARKS = "|»›•·"


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of `window` words that the text holds twice or more."""
    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])),
            lambda x: x["i"])))
        return bind(repeats, lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, x: total + x))

    def count(w: Column) -> Column:
        return F.when(F.size(w) < window + 1, 0).otherwise(bind(runs(w), lambda grams: F.when(
            F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered(grams))))
    return bind(tokens, count)


def bad_line(line: Column, max_marks: float = 0.2) -> Column:
    """True for a line of menu entries, of site furniture, or mostly of punctuation.

    * navigation: three or more menu marks, and one for every four words or more;
    * boilerplate: holds a phrase of `BOILERPLATE` and has at most 20 words;
    * punctuation: over `max_marks` of its visible characters are marks, with
      five marks or more, so short lines with ordinary punctuation stay.
    A line without words is never bad.
    """
    def judge(x: Column) -> Column:
        menu = F.size(F.split(x, f"[{MENU_MARKS}]")) - 1
        visible = F.length(F.regexp_replace(x, f"[{SPACE_CLASS}]+", ""))
        furniture = bind(F.lower(x), lambda low: reduce(or_, [low.contains(p) for p in BOILERPLATE]))
        return (bind(F.length(F.regexp_replace(x, r"[^\p{P}\p{S}]+", "")),
                     lambda marks: (marks >= 5) & (marks > max_marks * visible))
                | bind(menu, lambda n: (n >= 3) & (4 * n >= F.size(words(x))))
                | (furniture & (F.size(words(x)) <= 20)))
    return bind(line, judge)


def clean_lines(docs: DataFrame, max_lost: float = 0.3, text: str = "text") -> DataFrame:
    """Measure every text, drop its bad lines and say whether it is kept.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text, n_lines_removed, lost_share and kept to the
    columns of `docs`; an input column of one of these names is replaced.
    A text fails at once (base_failed) if it has fewer than 10 words or over
    20 % of its words lie in repeated runs of five. Otherwise it is kept
    unless more than `max_lost` of its visible characters were in bad lines.
    A null text counts as empty, so it fails; repeated rows are each judged alike.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACE_CLASS}]"))
    visible = lambda x: F.length(F.regexp_replace(x, f"[{SPACE_CLASS}]+", ""))
    counts = bind(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    count, clean = spare_names(docs, 2)
    measured = docs.withColumns({
        count: counts,
        "n_symbols": F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        clean: bind(F.split(body, "\n"), lambda every: bind(
            F.filter(every, lambda x: ~bad_line(x)), lambda good: F.struct(
                F.array_join(good, "\n").alias("text"),
                (F.size(every) - F.size(good)).cast("long").alias("removed")))),
    })
    lost = 1 - visible(F.col(f"{clean}.text")) / F.col(f"{count}.word_chars")
    return measured.withColumns({
        **{c: F.col(f"{count}.{c}") for c in ("n_words", "word_chars", "n_repeat_words")},
        "clean_text": F.col(f"{clean}.text"),
        "n_lines_removed": F.col(f"{clean}.removed"),
        "lost_share": F.when((F.col(f"{clean}.removed") > 0) & (F.col(f"{count}.word_chars") > 0), lost).otherwise(0.0),
        "base_failed": ((F.col(f"{count}.n_words") < 10)
                        | (100 * F.col(f"{count}.n_repeat_words") > 20 * F.col(f"{count}.n_words"))),
    }).drop(count, clean).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))


def kept_documents(docs: DataFrame, max_lost: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that `clean_lines` keeps, with their clean text and the columns of `docs`.

    A column n_chars, if there is one, gets the new length. Rejected rows are
    dropped by exploding an empty list, because a filter would be pushed below
    the measurements and make them run twice.
    """
    new = {text: F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    row = F.struct(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
    return clean_lines(docs, max_lost, text).select(
        F.inline(F.when(F.col("kept"), F.array(row)).otherwise(F.array().cast(f"array<{_type(docs)}>"))))


def _type(docs: DataFrame) -> str:
    return docs.schema.simpleString()
