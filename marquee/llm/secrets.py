"""Secret scans over a trigram index.

Every rule is a regular expression. From its parse tree follow the trigrams
that any match must hold, as a Boolean query. An index from trigram to texts
answers the queries, and only the texts it returns are searched with the
expression. A rule without a mandatory trigram is run over every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bind, small_side, spare_names, store

SPANS = "array<struct<kind:string,start:int,end:int>>"
# At most this many spellings of one place in an expression are told apart.
SPELLINGS = 64
# Characters that mark the parts of a match while a text is cut; a text's own are replaced by OTHER.
MARK, OTHER = "\ue000", "\ue001"


@dataclass(frozen=True)
class Rule:
    """One kind of secret: `lead` and `value` match one after the other.

    The expressions use the common subset of Java and Python and no capturing
    groups. A match counts if its value (with the lead if `whole`) has `least`
    characters; a shorter one is passed over, without another try inside it.
    """

    kind: str
    lead: str
    value: str
    least: int = 1
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?",
         r"[A-Za-z0-9+/_.=-]+", 12, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]+", 14),
    Rule("hex", "", "[0-9a-f]{16,}"),
)
# Public formats of widely used credentials.
MORE_RULES = (
    Rule("private_key", "-----BEGIN ", "(?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    Rule("stripe", "sk_live_", "[A-Za-z0-9]+", 16),
    Rule("jwt", "eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What lower-cased trigrams a match must hold.

    A list of conditions that must all hold; each is a list of alternatives,
    and an alternative holds if all its trigrams occur. Empty: no mandatory trigram.
    """
    found: list[list[frozenset[str]]] = []

    def close(spelt: set[str]) -> None:
        sets = [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in spelt]
        if all(sets):
            found.append(sorted((s for s in set(sets) if not any(o < s for o in sets)), key=sorted))

    def spellings(node: tuple) -> set[str] | None:
        """All strings a part can match, if they are few."""
        kind, held = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(held).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in held):
            return {chr(c).lower() for _, c in held}
        if kind == "SUBPATTERN":
            return sequence(held[-1])
        if kind == "BRANCH":
            parts = [sequence(p) for p in held[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and held[1] <= 2:
            one = sequence(held[2])
            return None if one is None else set().union(*(
                reduce(lambda a, b: {x + y for x in a for y in b}, [one] * n, {""})
                for n in range(held[0], held[1] + 1)))
        return None

    def sequence(parts) -> set[str] | None:
        total = {""}
        for part in parts:
            one = spellings(part)
            if one is None or len(total) * len(one) > SPELLINGS:
                return None
            total = {a + b for a in total for b in one}
        return total

    spelt = {""}
    for part in parser.parse(pattern):
        one = spellings(part)
        if one is None or len(spelt) * len(one) > SPELLINGS:
            close(spelt)
            spelt = one if one and len(one) <= SPELLINGS else {""}
        else:
            spelt = {a + b for a in spelt for b in one}
    close(spelt)
    return found


def running_sums(numbers: Column) -> Column:
    """Each number added to all before it.

    The list is summed in blocks of about the square root of its length, because
    a list that grows within `aggregate` is copied at every step.
    """
    def append(done: Column, x: Column) -> Column:
        return F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)

    def blocks(x: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(x))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(x) - 1, F.lit(0)), size), lambda at: F.slice(x, at + 1, size))
    none = F.array().cast("array<int>")
    total = lambda block: F.aggregate(block, F.lit(0), lambda n, x: n + x)
    return bind(bind(numbers, blocks), lambda each: bind(
        F.aggregate(F.transform(each, total), none, append), lambda before: F.flatten(F.transform(
            each, lambda block, k: F.transform(F.aggregate(block, none, append), lambda x: x + F.coalesce(F.get(before, k - 1), F.lit(0)))))))


def spans(text: Column, rule: Rule) -> Column:
    """(start, end) of the rule's matches, in code points, end exclusive.

    The text is cut at marks put around lead and value of every match, and
    the lengths of the pieces are added up.
    """
    pattern = f"{'(?i)' if rule.any_case else ''}({rule.lead})({rule.value})"
    pieces = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$1{MARK}$2{MARK}")), MARK)

    def cut(p: Column) -> Column:
        return bind(running_sums(F.transform(p, F.length)), lambda e: F.filter(F.transform(
            F.sequence(F.lit(0), F.size(e) - 4, F.lit(3)),
            lambda i: F.struct(F.get(e, i).alias("start"), F.get(e, i + 2).alias("end"),
                               (F.get(e, i + 2) - F.get(e, i + 1)).alias("long"))), lambda x: x["long"] >= rule.least))
    none = F.array().cast(SPANS)
    return bind(pieces, lambda p: F.when(F.size(p) < 4, none).otherwise(F.transform(
        cut(p), lambda x: F.struct(F.lit(rule.kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))))


def candidates(spark: SparkSession, texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, kinds): the rules whose trigram query a text satisfies.

    `texts` has `key` and `text`. The index holds a posting (gram, key) for
    every trigram that some query names; postings of one alternative are
    intersected by counting, alternatives united, and conditions intersected.
    """
    terms = [(r.kind, c, a, g, len(alternative), len(query))
             for r in rules if (query := trigram_query(r.lead + r.value))
             for c, condition in enumerate(query) for a, alternative in enumerate(condition) for g in sorted(alternative)]
    query = spark.createDataFrame(terms, "kind string, part int, option int, gram string, grams int, parts int")
    grams = F.array(*[F.lit(g) for g in sorted({t[3] for t in terms})])
    postings = texts.select("key", F.explode(bind(
        F.lower("text"), lambda low: F.filter(grams, lambda g: F.contains(low, g)))).alias("gram")).distinct()
    return (postings.join(F.broadcast(query), "gram")
            .groupBy("key", "kind", "part", "option", "grams", "parts").count().where("count = grams")
            .groupBy("key", "kind", "parts").agg(F.countDistinct("part").alias("met")).where("met = parts")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(spark: SparkSession, docs: DataFrame,
                 rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text: str = "text") -> DataFrame:
    """Add `secrets`, a list of (start, rank, end, kind) by start and then by the order of `rules`.

    Offsets count code points of the whole text; spans of different kinds may
    overlap. A null or empty text has an empty list. Repeated rows are answered
    alike. A column named `secrets` is replaced.
    """
    indexed = [r for r in rules if trigram_query(r.lead + r.value)]
    body, key, scanned, found = spare_names(docs, 4)
    plain = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(MARK), F.lit(OTHER))
    keyed = docs.withColumn(body, plain).withColumn(key, F.unhex(F.sha2(body, 256)))
    texts = keyed.select(F.col(key).alias("key"), F.col(body).alias("text"))
    hits = small_side(store(spark, candidates(spark, texts, indexed), "secret-candidates"))
    none = F.array().cast(SPANS)
    matched = store(spark, texts.join(hits, "key").select("key", F.concat(*[
        F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r)).otherwise(none) for r in indexed]
    ).alias("found")).where(F.size("found") > 0).groupBy("key").agg(F.first("found").alias("found")), "secret-spans")
    always = [spans(F.col(body), r) for r in rules if r not in indexed]
    rest = keyed.withColumn(scanned, F.concat(none, *always)).drop(body, "secrets")
    order = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)])
    every = F.transform(F.concat(scanned, F.coalesce(found, none)), lambda x: F.struct(
        x["start"].alias("start"), F.element_at(order, x["kind"]).alias("rank"),
        x["end"].alias("end"), x["kind"].alias("kind")))
    return (rest.join(small_side(matched).toDF(key, found), key, "left")
            .withColumn("secrets", F.array_sort(every)).drop(key, scanned, found))


def listed(found: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
