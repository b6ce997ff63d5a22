"""Select documents that resemble a target text by importance resampling.

Two generative models over hashed words and word pairs, one of the target
texts and one of all texts, give each document the log of its importance
weight. Adding Gumbel noise and keeping the k largest draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import store
from .textbytes import IS_SPACE, mix, span_hashes, text_bytes

BUCKETS = 1 << 15
# Labelled target texts used to fit the target model at most; the raw model counts every text.
TARGET_ROWS = 200_000
# Rows among which the last place of the sample is found by sorting.
SORTED_ROWS = 100_000

# 0 white space, 1 letters, digits and all non-ASCII, 2 marks.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[IS_SPACE] = 0


def grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Bucket numbers of each text's words, runs of marks, and neighbouring pairs of them."""
    for at in range(0, len(texts), 64):
        data, offsets = text_bytes(texts.slice(at, 64))
        kind = KIND[data]
        new = np.ones(len(data), bool)
        new[1:] = kind[1:] != kind[:-1]
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        word = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
        starts, ends = starts[word], ends[word]
        one = span_hashes(data, starts, ends)
        cuts = np.searchsorted(starts, offsets)
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            w = one[lo:hi]
            pairs = mix(w[:-1] * np.uint64(3) + w[1:])
            yield (np.concatenate([w, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def fitted(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The log ratio of target to raw probability for every bucket."""
    marked = docs.select("doc_id", "text").join(F.broadcast(target.select("doc_id", F.lit(1).alias("hit"))), "doc_id", "left")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for found, hit in zip(grams(batch.column(0)), batch.column(1).is_valid().to_pylist()):
                seen = np.bincount(found, minlength=BUCKETS) if len(found) > 2000 else None
                for row in (0, 1)[:1 + hit]:
                    if seen is None:
                        np.add.at(counts[row], found, 1)
                    else:
                        counts[row] += seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], names=["bucket", "raw", "target"])
    rows = (marked.select("text", "hit").mapInArrow(tally, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    counts = np.ones((2, BUCKETS))
    for bucket, raw, hits in rows:
        counts[:, bucket] += raw, hits
    share = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    return share[1] - share[0]


def weighted(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, log_weight) per document; a text without words has weight -1000."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratios[g].sum()) if len(g) else -1000.0 for g in grams(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(weights, pa.float64())],
                                             names=["doc_id", "text_hash", "log_weight"])
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        score, "doc_id long, text_hash long, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value: counts in ever finer bins, then a sort of one bin."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        inside = df.where(F.col(column).between(low, high))
        width = (high - low) / 1000
        bins = F.least(F.floor((F.col(column) - low) / width), F.lit(999)) if width > 0 else F.lit(0)
        counts = inside.groupBy(bins.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for row in counts:
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if low == high:
            return low
        if row["n"] <= SORTED_ROWS:
            return df.where(F.col(column).between(low, high)).orderBy(F.desc(column)).offset(k - 1).first()[column]


def resample(spark: SparkSession, docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 7) -> DataFrame:
    """Draw documents (doc_id, text) that read like those labelled quality 1.

    `share` is the part of all documents to draw; by default the part of good
    ones among the labelled. Returns per document: doc_id, log_weight, key (the
    weight with its noise) and kept. Noise is hashed from seed, doc_id and text, so
    a rerun draws alike and repeated rows share their fate; rows equal to the
    last one drawn are all kept. Null and empty texts are drawn last. Without
    good labels all weights are equal up to smoothing, and without documents the result is empty.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    target = good.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(TARGET_ROWS)
    if share is None:
        share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 1.0
    noise = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12) + 0.5) / float(2 ** 52)
    keyed = store(spark, weighted(docs, fitted(docs, target)).withColumn(
        "key", F.col("log_weight") - F.log(-F.log(noise))), "importance")
    k = round(share * keyed.count())
    last = kth_largest(keyed, "key", k) if k else float("inf")
    return keyed.select("doc_id", "log_weight", "key", (F.col("key") >= last).alias("kept"))
