"""Lexicon-and-rule sentiment scores as DataFrame operations.

A compound score in [-1, 1] per text, after Hutto and Gilbert's rule-based
method (ICWSM 2014), with the lexicon and modifier words given as tables:

* tokens split on white space; a token whose lower-case form is not in the
  lexicon loses edge ASCII punctuation; tokens under two characters drop;
* a lexicon hit starts at its valence; an all-caps hit in a text that also
  has a non-caps token gains 0.733 in magnitude;
* each booster (dampener) among the three preceding tokens adds (subtracts)
  0.293 in magnitude, weighted 1, 0.95, 0.9 by distance;
* each negator, or token ending in n't, among those three multiplies by -0.74;
* hits before the first 'but' count half, hits after it one and a half;
* a non-zero sum grows in magnitude by 0.292 per '!' (at most four) and, for
  '?', 0.18 each when two or three, 0.96 when more;
* compound = s / sqrt(s² + 15), rounded to four places; no hits gives 0;
* optionally, a set phrase counts as one token with a valence of its own.

The rows are hash-partitioned once by their key.  Tokens are exploded inside
those partitions, looked up in the lexicon and the modifiers, given their three
predecessors by a window over the same partitioning, and summed per row; the
sums join back to the rows without another exchange on their side.  Sums are
decimals, so the order in which partitions add hits never moves a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import WS_CLASS, polarity_label

# Rule constants of the method.
CAPS_BOOST = Decimal("0.733")
DEGREE_STEP = Decimal("0.293")
DISTANCE_WEIGHTS = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
NEGATION_FACTOR = Decimal("-0.74")
BEFORE_BUT, AFTER_BUT = Decimal("0.5"), Decimal("1.5")
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
NORMALIZE_ALPHA = 15.0

# Edge characters removed from tokens not found in the lexicon: Python's
# string.punctuation, as a regex character class.
_PUNCT = r"[!-/:-@\[-`{-~]"
EDGE_PUNCT = "^" + _PUNCT + "+|" + _PUNCT + "+$"


def _dec(x: Decimal) -> Column:
    return F.lit(x)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _punctuation_boost(text: Column) -> Column:
    bangs = F.least(_count_char(text, "!"), F.lit(EXCLAIM_MAX)) * F.lit(EXCLAIM_STEP)
    qs = _count_char(text, "?")
    ques = (F.when(qs > 3, F.lit(QUESTION_MANY))
            .when(qs > 1, qs * F.lit(QUESTION_STEP)).otherwise(F.lit(0.0)))
    return bangs + ques


def compound(total: Column, text: Column) -> Column:
    """Normalised score from the decimal hit sum and the text's punctuation."""
    s = total.cast("double")
    s = F.when(s > 0, s + _punctuation_boost(text)).when(s < 0, s - _punctuation_boost(text)) \
        .otherwise(F.lit(0.0))
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA)), 4)


def _hit_value(v0: Column, caps: Column, degs: list[Column], negs: list[Column],
               pos: Column, but_pos: Column) -> Column:
    """Rule-adjusted value of one lexicon hit (decimal)."""
    sign = F.when(v0 > 0, F.lit(1)).otherwise(F.lit(-1))
    lift = F.when(caps, _dec(CAPS_BOOST)).otherwise(_dec(Decimal("0")))
    for deg, w in zip(degs, DISTANCE_WEIGHTS):
        lift = lift + deg * _dec(DEGREE_STEP * w)
    n = sum(neg.cast("int") for neg in negs)
    neg_factor = (F.when(n == 0, _dec(Decimal("1")))
                  .when(n == 1, _dec(NEGATION_FACTOR))
                  .when(n == 2, _dec(NEGATION_FACTOR ** 2))
                  .otherwise(_dec(NEGATION_FACTOR ** 3)))
    but = (F.when(but_pos.isNull(), _dec(Decimal("1")))
           .when(pos < but_pos, _dec(BEFORE_BUT))
           .when(pos > but_pos, _dec(AFTER_BUT))
           .otherwise(_dec(Decimal("1"))))
    return (v0 + sign * lift) * neg_factor * but


def _kind_degree(kind: Column) -> Column:
    return (F.when(kind == "booster", F.lit(1))
            .when(kind == "dampener", F.lit(-1)).otherwise(F.lit(0)))


def _negates(kind: Column, low: Column) -> Column:
    return F.coalesce(kind == "negator", F.lit(False)) | F.coalesce(low.endswith("n't"), F.lit(False))


def _is_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _punctuated(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("token").rlike(EDGE_PUNCT)).select("token")


def idiom_matches(tokens: DataFrame, keys: Sequence[str], idioms: DataFrame) -> DataFrame:
    """The set phrases of each text: (keys, field, start, words, idiom), where `idiom` is the valence.

    `tokens` has the keys, field, pos and raw. From the left, the longest phrase
    that begins at a token is taken and the search goes on behind it. The words
    of a phrase may be in any case and have punctuation at their edges.
    """
    longest = idioms.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 1
    part = [*keys, "field"]
    seq = Window.partitionBy(*part).orderBy("pos")
    words = tokens.select(*part, "pos", F.regexp_replace(F.lower("raw"), EDGE_PUNCT, "").alias("w0"))
    words = words.select("*", *[F.lead("w0", k).over(seq).alias(f"w{k}") for k in range(1, longest)])
    # Only tokens that begin some phrase are looked up with what follows them.
    begins = idioms.select(F.substring_index("phrase", " ", 1).alias("w0")).distinct()
    runs = F.array(*[F.concat_ws(" ", *[f"w{k}" for k in range(n)]) for n in range(1, longest + 1)])
    begun = words.join(begins, "w0", "left_semi").select(*part, "pos", F.explode(F.array_distinct(runs)).alias("phrase"))
    found = begun.join(idioms.select("phrase", F.col("valence").alias("idiom")), "phrase")
    size = F.size(F.split("phrase", " "))
    per_text = found.groupBy(*part).agg(F.array_sort(F.collect_list(
        F.struct("pos", (-size).alias("order"), size.alias("words"), "idiom"))).alias("found"))
    taken = F.aggregate("found", F.filter("found", lambda _: F.lit(False)), lambda done, x: F.when(
        x["pos"] >= F.coalesce(F.try_element_at(done, F.lit(-1))["pos"] + F.try_element_at(done, F.lit(-1))["words"], F.lit(0)),
        F.array_append(done, x)).otherwise(done))
    return per_text.select(*part, F.explode(taken).alias("m")).select(*part, F.col("m.pos").alias("start"), "m.words", "m.idiom")


def _join_idioms(tokens: DataFrame, keys: Sequence[str], idioms: DataFrame) -> DataFrame:
    """Replace the tokens of each set phrase by its first one, with the phrase's valence
    in `idiom` and whether all its words are in capitals in `idiom_caps`."""
    part = [*keys, "field"]
    covered = idiom_matches(tokens, keys, idioms).select(*part, "start", "idiom", F.explode(F.sequence(
        F.col("start"), F.col("start") + F.col("words") - 1)).alias("pos"))
    marked = tokens.join(covered, [*part, "pos"], "left")
    whole = Window.partitionBy(*part, "start")
    caps = F.min(_is_caps(F.regexp_replace("raw", EDGE_PUNCT, ""))).over(whole)
    rest = marked.where("start is null").select(*part, "pos", "raw", "idiom", F.lit(None).cast("boolean").alias("idiom_caps"))
    first = marked.where("start is not null").withColumn("idiom_caps", caps).where("pos = start")
    return rest.unionByName(first.select(*rest.columns))


def _sum_by_row(hits: DataFrame, keys: Sequence[str], fields: Sequence[str],
                value: Column) -> DataFrame:
    return hits.groupBy(*keys).agg(*[
        F.sum(F.when(F.col("field") == c, value)).alias(f"_sum_{i}")
        for i, c in enumerate(fields)])


def hit_sums(texts: DataFrame, keys: Sequence[str], fields: Sequence[str],
             lexicon: DataFrame, modifiers: DataFrame, idioms: DataFrame | None = None) -> DataFrame:
    """Per row: the decimal hit sum of each field, predecessors by a window.

    `texts` should be partitioned by the keys so that nothing below shuffles.
    """
    lex = lexicon.select(F.col("token").alias("_lt"), F.col("valence").alias("_lv"))
    punct = _punctuated(lexicon).select(F.col("token").alias("_rt"), F.lit(True).alias("_in_lex"))
    mods = modifiers.select(F.col("token").alias("_mt"), F.col("kind").alias("_kind"))
    tokens = texts.select(*keys, "field",
                          F.posexplode(F.split("text", WS_CLASS + "+")).alias("pos", "raw"))
    tokens = tokens.where(F.col("raw") != "")
    valence, caps, phrase, extra = F.col("_lv"), _is_caps(F.col("tok")), F.lit(False), []
    if idioms is not None:
        tokens = _join_idioms(tokens, keys, idioms)
        valence, caps, extra = F.coalesce("idiom", "_lv"), F.coalesce("idiom_caps", caps), ["idiom", "idiom_caps"]
        phrase = F.col("idiom").isNotNull()
    tokens = tokens.join(punct, F.lower("raw") == F.col("_rt"), "left")
    tok = F.when(F.col("_in_lex"), F.col("raw")).otherwise(F.regexp_replace("raw", EDGE_PUNCT, ""))
    tokens = tokens.select(*keys, "field", "pos", *extra, tok.alias("tok")).where((F.length("tok") >= 2) | phrase)
    # The words of a phrase are neither hits nor modifiers.
    tokens = tokens.withColumn("low", F.lower("tok") if idioms is None else F.when(~phrase, F.lower("tok")).otherwise(""))
    tokens = (tokens.join(lex, F.col("low") == F.col("_lt"), "left")
              .join(mods, F.col("low") == F.col("_mt"), "left"))
    tokens = tokens.select(*keys, "field", "pos", "low", valence.alias("_lv"), caps.alias("caps"),
                           _negates(F.col("_kind"), F.col("low")).alias("neg"),
                           _kind_degree(F.col("_kind")).alias("deg"))
    part = [*keys, "field"]
    seq = Window.partitionBy(*part).orderBy("pos")
    whole = seq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ctx = tokens.select(
        *part, "pos", "_lv", "caps",
        *[F.coalesce(F.lag("deg", d).over(seq), F.lit(0)).alias(f"deg{d}") for d in (1, 2, 3)],
        *[F.coalesce(F.lag("neg", d).over(seq), F.lit(False)).alias(f"neg{d}") for d in (1, 2, 3)],
        F.max(~F.col("caps")).over(whole).alias("mixed"),
        F.min(F.when(F.col("low") == "but", F.col("pos"))).over(whole).alias("but_pos"))
    value = _hit_value(
        F.col("_lv"), F.col("caps") & F.col("mixed"),
        [F.col(f"deg{d}") for d in (1, 2, 3)], [F.col(f"neg{d}") for d in (1, 2, 3)],
        F.col("pos"), F.col("but_pos"))
    return _sum_by_row(ctx.where(F.col("_lv").isNotNull()), keys, fields, value)


def score_columns(df: DataFrame, keys: Sequence[str], columns: dict[str, str],
                  lexicon: DataFrame, modifiers: DataFrame, idioms: DataFrame | None = None) -> DataFrame:
    """Add one compound score column per text column.

    `columns` maps a text column to the name of its score column.  Null text
    gives a null score.  `keys` must identify rows uniquely.  With `idioms`
    (phrase, valence), set phrases are scored as a whole.
    """
    keys, fields = list(keys), list(columns)
    base = df.repartition(*keys)
    stacked = base.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in fields])).alias("_t"))
    texts = stacked.select(*keys, "_t.field", "_t.text").where(F.col("text").isNotNull())
    per_row = hit_sums(texts, keys, fields, lexicon, modifiers, idioms)
    out = base.join(per_row, keys, "left")
    for i, c in enumerate(fields):
        total = F.coalesce(F.col(f"_sum_{i}"), F.lit(Decimal("0")))
        out = out.withColumn(columns[c], F.when(F.col(c).isNotNull(), compound(total, F.col(c))))
    return out.drop(*[f"_sum_{i}" for i in range(len(fields))])


def label_columns(df: DataFrame, keys: Sequence[str], columns: dict[str, str],
                  lexicon: DataFrame, modifiers: DataFrame, idioms: DataFrame | None = None) -> DataFrame:
    """Add one polarity label column per text column (scores not kept)."""
    tmp = {c: f"_score_{i}" for i, c in enumerate(columns)}
    scored = score_columns(df, keys, tmp, lexicon, modifiers, idioms)
    for c, label in columns.items():
        scored = scored.withColumn(label, polarity_label(F.col(tmp[c])))
    return scored.drop(*tmp.values())
