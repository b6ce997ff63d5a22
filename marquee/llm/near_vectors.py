"""Near-duplicate vectors by cross-polytope hashing, with every pair verified.

A vector is turned by random signs and fast Hadamard transforms; the axis it
then lies closest to, with its sign, is one hash. A table's bucket is made of
two such hashes. Each vector also probes buckets made with its next-best axes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import small_side, store
from .components import connected_components

# Of pairs with a cosine of exactly 0.95, these find over 99.9 % in 16 to 768 dimensions, and closer pairs more surely.
TABLES, PROBES = 8, 2
# Rows compared in one task at a time, and the size above which a bucket is split into blocks.
GROUP, BLOCK = 20_000, 2_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; the width is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
        half *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers in each table (rows, tables, 1 + probes): the vector's own first, then the likeliest others."""
    n, width = vectors.shape
    size = 1 << max(2, (width - 1).bit_length())
    padded = np.zeros((n, size), np.float32)
    padded[:, :width] = vectors
    out = np.zeros((n, tables, 1 + probes), np.int32)
    for table in range(tables):
        signs = np.random.default_rng(1000 + table).choice(np.float32([-1, 1]), (2, 3, size))
        axes, gaps = [], []
        for turn in range(2):
            y = padded
            for k in range(3):
                y = hadamard(y * signs[turn, k]) / np.float32(size ** 0.5)
            top = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :1 + probes]
            high = np.take_along_axis(y, top, 1)
            axes.append(2 * top + (high > 0))
            gaps.append(np.abs(high[:, :1]) - np.abs(high))
        one, two = axes
        code = lambda a, b: (a * 2 * size + b) % (2 ** 31 - 1)
        out[:, table, 0] = code(one[:, 0], two[:, 0])
        # Change one hash at a time, by the smallest loss of height first.
        other = np.concatenate([code(one[:, 1:], two[:, :1]), code(one[:, :1], two[:, 1:])], axis=1)
        order = np.argsort(np.concatenate([gaps[0][:, 1:], gaps[1][:, 1:]], axis=1), axis=1, kind="stable")
        out[:, table, 1:] = np.take_along_axis(other, order[:, :probes], 1)
    return out


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, scaled so that squares of huge and tiny numbers stay finite."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    return x / np.abs(x).max(axis=1, keepdims=True)


def placed(vectors: DataFrame) -> DataFrame:
    """Add `places` to (id, n, vector): the vector's buckets in all tables, as `buckets` gives them."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sizes = np.diff(batch.column(2).offsets.to_numpy())
                for size in np.unique(sizes):
                    part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    found = buckets(matrix(part.column(2)))
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found[0].size)
                    yield part.append_column("places", lists.cast(pa.list_(pa.int32())))
    return vectors.mapInArrow(place, T.StructType([*vectors.schema, T.StructField("places", T.ArrayType(T.IntegerType()))]))


def first_shared(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of vectors the first table where they meet, and their smallest common bucket there.

    They meet in a bucket that is the own one of either. Every pair given must meet somewhere.
    """
    theirs, ours = (one[:, :, :1] == two).any(axis=2), (two[:, :, :1] == one).any(axis=2)
    table = (theirs | ours).argmax(axis=1)
    row, never = np.arange(len(one)), np.iinfo(np.int32).max
    return table, np.minimum(np.where(theirs[row, table], one[row, table, 0], never),
                             np.where(ours[row, table], two[row, table, 0], never))


def lowest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of `n` rows the smallest row reachable over the links (i, j)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def compare(key: tuple[pa.Scalar, ...], table: pa.Table, least: float) -> pa.Table:
    """Links within the buckets of `table`, between two blocks or inside one.

    Each link counts only in the first bucket that its two vectors share, so
    counts from all buckets add up. Returns for every linked row: id, others
    (rows equal to its partners) and low (a row that it is joined with).
    """
    across = key[1].as_py() != key[2].as_py()
    table = table.sort_by([("width", "ascending"), ("bucket", "ascending")]).combine_chunks()
    ids, n, bucket, number, turn, block, width = (table.column(c).to_numpy() for c in (
        "id", "n", "bucket", "number", "turn", "block", "width"))
    places = table.column("places").chunk(0).flatten().to_numpy().reshape(len(ids), TABLES, 1 + PROBES) if len(ids) else None
    cuts = np.flatnonzero(np.diff(bucket) | np.diff(width)) + 1
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
        own = turn[lo:hi] == 0
        home = np.flatnonzero(own)
        if hi - lo < 2 or not len(home):
            continue
        x = matrix(table.column("vector").chunk(0).slice(lo, hi - lo))
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        i, j = np.nonzero(x[home] @ x.T >= least)
        i = home[i]
        once = np.where(own[j], i < j, True) & ((block[lo + i] != block[lo + j]) == across)
        i, j = i[once], j[once]
        here, code = bucket[lo] % TABLES, number[lo]
        counted = [np.zeros(0, bool)]
        for at in range(0, len(i), 100_000):
            first, smallest = first_shared(places[lo + i[at:at + 100_000]], places[lo + j[at:at + 100_000]])
            counted.append((first == here) & (smallest == code))
        counted = np.concatenate(counted)
        i, j = i[counted], j[counted]
        others = np.zeros(hi - lo, np.int64)
        np.add.at(others, i, n[lo + j])
        np.add.at(others, j, n[lo + i])
        linked = np.flatnonzero(others)
        low = lowest(hi - lo, i, j)
        for column, values in zip(out, (ids[lo + linked], others[linked], ids[lo + low[linked]])):
            column.append(values)
    return pa.table(dict(zip(("id", "others", "low"), map(np.concatenate, out))))


def near_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least `least`.

    Returns per row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id). Equal vectors
    form one class with a count, so copies are not compared with each other. Links are
    counted where they are found; only counts and a few joining links of each bucket leave its task.
    Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing; vectors of different length never link. Rows without a
    vec_id count as links of others, but have no component unless a linked row
    has an id. Large buckets are compared block by block; no pair is left out.
    """
    kind = "float" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "double"
    rows = vectors.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    sound = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    classes = store(spark, placed(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n")).select(F.xxhash64("vector").alias("id"), "n", "vector", "vec_id")),
        "vector-classes")
    spread = classes.select("id", "n", "vector", "places", F.size("vector").alias("width"), F.posexplode("places").alias("at", "number"))
    table = F.floor(F.col("at") / (1 + PROBES))
    spread = spread.withColumns({"turn": F.col("at") % (1 + PROBES), "bucket": F.col("number").cast("long") * TABLES + table})
    hot = store(spark, spread.groupBy("width", "bucket").count().where(F.col("count") > BLOCK).select(
        "width", "bucket", F.ceil(F.col("count") / BLOCK).alias("blocks")), "vector-buckets")
    groups = max(1, classes.count() * TABLES * (1 + PROBES) // GROUP)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    sent = spread.join(small_side(hot), ["width", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "id", "n", "vector", "places", "width", "number", "turn", "bucket", block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    links = store(spark, sent.groupBy(
        F.pmod(F.xxhash64("width", "bucket"), F.lit(groups)).alias("part"), F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j")).applyInArrow(
            lambda key, t: compare(key, t, least), "id long, others long, low long"), "vector-links")
    linked = links.groupBy("id").agg(F.sum("others").alias("others"))
    groups_of = connected_components(spark, links, "id", "low")
    named = (classes.join(linked, "id", "left").join(groups_of, classes["id"] == groups_of["node"], "left")
             .select("id", "vec_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("group")))
    names = named.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    named = store(spark, named.join(names, "group").select("id", "n_links", "component_id"),
                  "vector-names")
    return rows.select("vec_id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("id")).join(
        named, "id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                    F.coalesce("component_id", "vec_id").alias("component_id"),
                                    F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))
