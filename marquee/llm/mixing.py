"""Mix sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bind, small_side, spare_names, store

# A mean above this is split into several draws, whose sum has the same distribution.
MEAN_PER_DRAW = 8.0
# Beyond this many copies one draw of mean 8 has a chance under 1e-17.
MOST_PER_DRAW = 48


def tempered_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """Target weights (source, weight) in proportion to each source's characters to `power`.

    A power of 1 keeps the natural mix, 0 gives every source the same share.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double")
    return docs.groupBy("source").agg(F.pow(size, F.lit(power)).alias("weight"))


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) with 52 random bits, fixed by the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 12) / float(2 ** 52)


def poisson(mean: Column, draw: Column) -> Column:
    """The Poisson quantile of the uniform number `draw` for a mean up to MEAN_PER_DRAW."""
    def quantile(m: Column) -> Column:
        chances = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_DRAW)), F.array(F.exp(-m)),
                              lambda p, k: F.array_append(p, F.element_at(p, -1) * m / k))
        below = F.aggregate(chances, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")), lambda s, p: F.struct(
            (s["sum"] + p).alias("sum"), (s["n"] + F.when(s["sum"] + p <= draw, 1).otherwise(0)).alias("n")))
        return below["n"]
    return bind(mean, quantile)


def mix_sources(spark: SparkSession, docs: DataFrame, weights: DataFrame, seed: int = 7,
                budget: float = 1.0) -> DataFrame:
    """Repeat documents so that the sources' characters reach their target shares.

    `weights` (source, weight) need not sum to one. With a budget of 1 the mix
    is expected to hold as many characters as `docs`. Each document is drawn
    with the mean (target characters) / (characters of its source): its count is
    the Poisson quantile of a number hashed from seed, doc_id and text, so a rerun
    or a retried task repeats the same mix. Counts above zero give one row per
    copy, and the rows are dealt to partitions and ordered by hash: a global shuffle.

    Returns the columns of `docs` (those the library needs are doc_id, text,
    source) and `copy`, from 1, which replaces a column of that name. A null
    source is a source of its own. Sources without a weight, with a null,
    negative or zero weight, or without characters are left out. Identical rows
    get identical counts.
    """
    docs = docs.drop("copy")
    group, mean, count, place = spare_names(docs, 4)
    size = F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size")
    sizes = docs.groupBy("source").agg(size)
    target = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    known = store(spark, sizes.join(target, sizes["source"].eqNullSafe(target["source"]))
                  .select(sizes["source"], "size", "weight").where("size > 0"), "mix-sources")
    total = known.agg(F.sum("size").alias("all"), F.sum("weight").alias("of")).first()
    means = known.select(F.col("source").alias(group), (F.col("weight") / F.lit(total["of"] or 1.0) * F.lit(total["all"] or 0.0)
                                                        * F.lit(budget) / F.col("size")).alias(mean))
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    draws = F.ceil(F.col(mean) / MEAN_PER_DRAW)
    counted = docs.join(small_side(means), docs["source"].eqNullSafe(means[group])).withColumn(
        count, bind(key, lambda k: F.aggregate(
            F.sequence(F.lit(1).cast("long"), draws), F.lit(0),
            lambda n, i: n + poisson(F.col(mean) / draws, uniform(k, i)))))
    copies = counted.select(*[f"`{c}`" for c in docs.columns], F.explode(
        F.when(F.col(count) > 0, F.sequence(F.lit(1), F.col(count)))).alias("copy"))
    by_hash = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.xxhash64("text"), F.col("copy"))
    return (copies.withColumn(place, by_hash).repartition(place)
            .sortWithinPartitions(place).drop(place))
