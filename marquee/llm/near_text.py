"""Near-duplicate texts by b-bit MinHash, confirmed on whole shingle sets.

Texts with equal shingle sets form one class. Each class gets 64 minima; four
of them at a time make a bucket, so two sets of similarity 0.8 miss all 16
buckets once in 4,500 times. Of every minimum only four bits are retained;
counting equal ones, less the one in sixteen that agree by chance, estimates
the similarity of a candidate pair before any text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import small_side, store
from .components import connected_components
from .textbytes import LOWER, mix, span_hashes, text_bytes, word_bounds

MINIMA, PER_BUCKET, BITS = 64, 4, 4
# How many standard errors (0.053 at similarity 0.8) an estimate may fall short.
SLACK = 4.5
# Texts hashed at once.
SLICE = 64
# Buckets with more members are compared in blocks of about this many texts.
LARGE, BLOCK = 64, 256

SKETCH = ("doc_id long, n_shingles long, set_hash long, buckets array<long>, "
          "low_bits array<long>")
_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_TIMES, _PLUS = _SEEDS[:MINIMA] | np.uint64(1), _SEEDS[MINIMA:]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's `width`-word shingles.

    Words are runs without white space, A-Z in lower case. A text of fewer
    words has its whole word sequence as its only shingle, one without words none.
    """
    if len(texts) > SLICE:  # working arrays that fit the processor's cache
        for at in range(0, len(texts), SLICE):
            yield from shingle_sets(texts.slice(at, SLICE), width)
        return
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets)
    hashes = span_hashes(LOWER[data], starts, ends)
    first = np.searchsorted(starts, offsets)
    for lo, hi in zip(first[:-1], first[1:]):
        w = hashes[lo:hi]
        if not len(w):
            yield w
            continue
        size = min(width, len(w))
        total = np.full(len(w) - size + 1, size, np.uint64)
        for k in range(size):
            total += w[k:len(w) - size + 1 + k] * _TIMES[k]
            total = mix(total)
        yield np.unique(total)


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a shingle set."""
    return int(mix(mix(shingles + _PLUS[0]).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def minima_of(shingles: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at:at + 512]
        np.minimum(low, (_TIMES[:, None] * part).min(axis=1), out=low)
    return low


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: its set's size and hash, bucket keys and packed low bits."""
    places = (np.arange(MINIMA, dtype=np.uint64) % np.uint64(64 // BITS)) * np.uint64(BITS)
    groups = np.arange(MINIMA // PER_BUCKET, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, hashes, buckets, bits = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n.append(len(s))
                if not len(s):
                    hashes.append(None), buckets.append([]), bits.append([])
                    continue
                low = minima_of(s)
                key = groups.copy()
                for k in range(PER_BUCKET):
                    key = mix(key * _TIMES[k] + low[k::PER_BUCKET])
                kept = (mix(low) & np.uint64((1 << BITS) - 1)) << places
                hashes.append(set_hash(s))
                buckets.append(key.view(np.int64))
                bits.append(np.bitwise_or.reduce(kept.reshape(-1, 64 // BITS), axis=1).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(hashes, pa.int64()),
                 pa.array(buckets, longs), pa.array(bits, longs)],
                names=["doc_id", "n_shingles", "set_hash", "buckets", "low_bits"])
    return docs.mapInArrow(sketch, SKETCH)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed low-bit lists, corrected for chance agreement."""
    def differing(k: int) -> Column:
        x = F.get(a, k).bitwiseXOR(F.get(b, k))
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(0x1111111111111111))
    unequal = sum((differing(k) for k in range(1, MINIMA * BITS // 64)), differing(0))
    chance = 1 / 2 ** BITS
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def confirmed(spark: SparkSession, docs: DataFrame, classes: DataFrame, pairs: DataFrame,
              width: int, percent: int) -> DataFrame:
    """The `pairs` (a, b) of classes whose whole sets have the wanted similarity.

    The texts are fetched by the smallest doc_id of each class.
    """
    needed = store(spark, pairs.select("a").union(pairs.select("b")).distinct()
                   .join(classes.select(F.col("set_hash").alias("a"), "doc_id"), "a"), "near-needed")
    texts = docs.join(small_side(needed), "doc_id").select("a", "text")
    both = (pairs.join(texts.select(F.col("a").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.withColumnRenamed("text", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[str | None, np.ndarray] = (None, np.zeros(0, np.uint64))
        for batch in batches:
            links = []
            for a, b, text, right in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         batch.column(2), shingle_sets(batch.column(3), width)):
                text = text.as_py()
                if text != last[0]:
                    last = (text, next(shingle_sets(pa.array([text], pa.large_string()), width)))
                left = last[1]
                both = len(np.intersect1d(left, right, assume_unique=True))
                if (100 * both >= percent * (len(left) + len(right) - both)
                        and set_hash(left) == a and set_hash(right) == b):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return both.mapInArrow(check, "a long, b long").distinct()


def near_groups(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are alike.

    Two documents are linked if 100 * |A and B| >= percent * |A or B|. Returns
    per row: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (doc_id = component_id). Null and empty texts have no
    shingles and link with nothing. Rows with one doc_id stand for
    themselves each; rows without one are compared with exact copies only and
    kept if those have no doc_id either.

    Within a bucket every class is first compared with the smallest one, so a
    group of copies costs a few comparisons for each member. Classes of a bucket
    that are then still in different groups are all compared: one by one in
    small buckets, and in large ones as blocks of texts, whose common shingles
    a matrix product counts without a row for every pair. No candidate is left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = store(spark, sketches(docs, width), "near-sketches")
    classes = store(spark, rows.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"),
        F.first("low_bits").alias("low_bits")), "near-classes")
    members = classes.select(F.explode("buckets").alias("bucket"), "set_hash")
    shared = members.groupBy("bucket").agg(F.min("set_hash").alias("a"), F.max("set_hash").alias("z")).where("a < z")
    members = store(spark, members.join(shared.select("bucket", "a"), "bucket"), "near-buckets")
    bits = classes.select("set_hash", "low_bits")
    least = percent / 100 - SLACK * 0.053
    alike = estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= least

    def links_of(pairs: DataFrame) -> DataFrame:
        return store(spark, confirmed(spark, docs, classes, pairs, width, percent), "near-links")

    first = members.select("a", F.col("set_hash").alias("b")).where("a <> b").distinct()
    tried = store(spark, first.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
                  .where(alike).select("a", "b"), "near-pairs")
    groups = connected_components(spark, links_of(tried), "a", "b")
    labelled = (members.join(groups, members["set_hash"] == groups["node"], "left")
                .select("bucket", "a", "set_hash", F.coalesce("component", "set_hash").alias("group")))
    split = labelled.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h"),
                                           F.count("*").alias("n")).where("g < h")
    rest = store(spark, labelled.join(split.select("bucket", "n"), "bucket"), "near-open")
    small = rest.where(F.col("n") <= LARGE).join(bits, "set_hash")
    one, two = (small.select("bucket", F.col("set_hash").alias(k), F.col("group").alias(f"group_{k}"),
                             F.col("low_bits").alias(f"bits_{k}")) for k in "ab")
    pairs = one.join(two, (one["bucket"] == two["bucket"]) & (F.col("a") < F.col("b"))
                     & (F.col("group_a") != F.col("group_b")) & alike).select("a", "b").distinct()
    more = links_of(store(spark, pairs.join(tried, ["a", "b"], "left_anti"), "near-pairs"))
    large = rest.where(F.col("n") > LARGE)
    if not large.isEmpty():
        clusters = connected_components(spark, large, "a", "set_hash")
        more = more.union(store(spark, block_links(docs, classes, clusters, width, percent), "near-links"))
    if not more.isEmpty():
        groups = connected_components(spark, groups.select("node", "component").union(more), "node", "component")

    named = classes.join(groups, classes["set_hash"] == groups["node"], "left").select(
        "set_hash", "doc_id", F.coalesce("component", "set_hash").alias("group"))
    names = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    names = store(spark, named.join(names, "group").select("set_hash", "component_id"), "near-names")
    return rows.select("doc_id", "n_shingles", "set_hash").join(names, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"),
                   F.col("component_id").isNull()).alias("kept"))


def block_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, width: int,
                percent: int) -> DataFrame:
    """Compare all classes of each cluster (node, component) in pairs of blocks.

    Returns links (a, b) that join what is linked; a class linked with many
    others of a pair of blocks appears once.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = clusters.join(sizes, "component").select(
        F.col("node").alias("set_hash"), "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("own"))
    texts = docs.join(small_side(dealt.join(classes.select("set_hash", "doc_id"), "set_hash")), "doc_id")
    sent = texts.select("component", "own", "set_hash", "text",
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table.column("set_hash").to_numpy()
        sets = list(shingle_sets(table.column("text").combine_chunks(), width))
        right = [k for k, s in enumerate(sets) if set_hash(s) == ids[k]]
        ids, sets = ids[right], [sets[k] for k in right]
        low = joined(similar(sets, percent)) if sets else np.zeros(0, np.int64)
        far = np.flatnonzero(low != np.arange(len(low)))
        return pa.table({"a": ids[low[far]], "b": ids[far]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return (sent.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        "set_hash", "text")
            .groupBy("component", "i", "j").applyInArrow(compare, "a long, b long").distinct())


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets reach the similarity, as a square truth table."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = seen[column] > 1  # a shingle of one set alone is common to none
    owner, column = owner[often], np.unique(column[often], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[lo:hi], column[lo:hi] - at] = 1
        both += holds @ holds.T
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def joined(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric truth table the smallest index reachable from it."""
    low = np.arange(len(links))
    while True:
        new = np.where(links | np.eye(len(links), dtype=bool), low, len(links)).min(axis=1)
        if (new == low).all():
            return low
        low = new


def one_of_each_group(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the row of smallest doc_id, once.

    A missing doc_id counts as the largest. Where some are missing or repeated,
    rows are told apart by numbers of their own, so that different texts under
    one doc_id do not remove each other.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        gone = store(spark, near_groups(spark, docs, width, percent).where("not kept").select("doc_id"), "near-gone")
        return docs.join(small_side(gone), "doc_id", "left_anti")
    rows = store(spark, docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near-rows")
    groups = near_groups(spark, rows.select(F.col("row").alias("doc_id"), "doc.text"), width, percent)
    first = (groups.select(F.col("doc_id").alias("row"), "component_id")
             .join(rows.select("row", F.col("doc.doc_id").alias("id")), "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")))
    return rows.join(store(spark, first.select("first.row"), "near-first"), "row", "left_semi").select("doc.*")
