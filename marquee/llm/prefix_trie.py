"""Prefix trie of conversations from vertical bitmaps.

Conversations are cut into shards of consecutive ids. In a shard every pair of
a position and a turn has a bitmap of the conversations that hold it. Going
down from the root, a node's bitmap intersected with those of the next position
gives its children; the number of bits is its size, and the bits without a next
turn are the conversations that end there. Nodes of all shards are then merged
by a digest of their path, so one that very many conversations pass through is
counted in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import small_side, store, words

# A shard is full at this many conversations or turns; a longer conversation is a shard of its own.
CONVERSATIONS, TURNS = 4096, 200_000
# A node with more children than this is looked up by broadcast; there are few such nodes.
HOT = 100_000
ROOT = b"\0" * 16

NODES = ("node binary, depth int, parent binary, above array<binary>, last_words long, conv_id long, "
         "n_convs long, n_ends long, ends string")


class Trie(NamedTuple):
    """`nodes` has a row per node; `ends` lists the conversations that end at each node."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie of one shard: NODES rows, from conversations with ascending ids.

    A turn is a digest and its number of words. `above` names the ancestors 1,
    2, 4, 8, ... levels up, without the root.
    """
    holds: dict[tuple[int, bytes], int] = {}
    longer: list[int] = []
    for k, conversation in enumerate(turns):
        bit = 1 << k
        for depth, (turn, _) in enumerate(conversation):
            holds[depth, turn] = holds.get((depth, turn), 0) | bit
            if depth == len(longer):
                longer.append(0)
            longer[depth] |= bit
    path: list[bytes] = []
    waiting = [(0, (1 << len(ids)) - 1, ROOT, 0)]
    while waiting:
        depth, members, node, size = waiting.pop()
        del path[depth:]
        path.append(node)
        onward = members & longer[depth] if depth < len(longer) else 0
        ended = members ^ onward
        stopped = []
        while ended:
            last = ended & -ended
            stopped.append(ids[last.bit_length() - 1])
            ended ^= last
        above, step = [], 1
        while step < depth:
            above.append(path[depth - step])
            step *= 2
        first = ids[(members & -members).bit_length() - 1]
        yield (node, depth, path[depth - 1] if depth else None, above, size, first, members.bit_count(), len(stopped),
               ",".join(map(str, stopped)) if stopped else None)
        while onward:
            turn, size = turns[(onward & -onward).bit_length() - 1][depth]
            child = onward & holds[depth, turn]
            onward ^= child
            waiting.append((depth + 1, child, hashlib.blake2b(node + turn, digest_size=16).digest(), size))


def _sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of rows (conv_id, turn digest or null, words) that come in order."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def finished() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, turns):
            rows.append(row)
            if len(rows) == 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)
    for batch in batches:
        for conv_id, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= CONVERSATIONS or held >= TURNS:
                    yield from finished()
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, size))
                held += 1
    if ids:
        yield from finished()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    key, number = pa.binary(), pa.int64()
    kinds = (key, pa.int32(), key, pa.list_(key), number, number, number, number, pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=[f.split(" ")[0] for f in NODES.split(", ")])


def prefix_trie(spark: SparkSession, turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """Merge conversations (conv_id, turn, role, text) that begin alike into a trie.

    A node stands for a distinct sequence of first turns, the root for none.
    Turns are equal if role and text are; null counts as empty. They are taken
    by number, missing numbers first and equal ones by digest. Conversations of
    `ids` (conv_id) without turns are members of the root alone; rows without a
    conv_id are left out. Without any conversation there is no node.

    Nodes: node (a digest), depth, conv_id (smallest member), parent_conv_id
    (that of the parent), n_convs (members), n_children, n_leaves (childless
    nodes of the subtree, itself included) and saved_tokens: over the subtree,
    the words of each node's last turn times its members but one, which is what
    sharing prefixes saves. Ends: node, first (an id) and conv_ids, the ids in
    order, joined by commas; a node's lists continue each other by `first`.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"),
                        F.size(words(text)).cast("long").alias("size"))
    if ids is not None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "content", "size")]
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id"), *nothing))
    rows = store(spark, rows.where("conv_id is not null"), "trie-turns")
    shards = store(spark, rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "content")
                   .select("conv_id", "content", "size").mapInArrow(_sharded, NODES), "trie-shards")
    # All but the counts follow from the node itself, so they are keys and the counts combine early.
    nodes = store(spark, shards.groupBy("node", "depth", "parent", "above", "last_words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")), "trie-nodes")
    ends = shards.where("n_ends > 0").select("node", F.substring_index("ends", ",", 1).cast("long").alias("first"),
                                             F.col("ends").alias("conv_ids"))

    # A node with one member has one leaf below it and saves nothing, so only shared nodes are summed up.
    single = F.col("n_convs") == 1
    below = nodes.where("depth > 0").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.count_if(single).alias("lone")).withColumnRenamed("parent", "node")
    shared = store(spark, nodes.where(~single | (F.col("depth") == 0)).join(below, "node", "left").select(
        "node", "depth", "above", "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("lone", F.lit(1)).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("last_words")).alias("saved_tokens")), "trie-shared")
    totals = subtree_sums(spark, shared.where("depth > 0").select("node", "above", "n_leaves", "saved_tokens"),
                          shared.agg(F.max("depth")).first()[0] or 0)
    root = shared.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).withColumn("node", F.lit(ROOT))
    summed = store(spark, shared.select("node", "conv_id", "n_children").join(totals.unionByName(root), "node"), "trie-sums")

    parents = summed.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper"), "n_children")
    hot = small_side(parents.where(F.col("n_children") > HOT).select("parent", F.col("upper").alias("hot_upper")))
    other = parents.where(F.col("n_children") <= HOT).select(F.col("parent").alias("near"), "upper")
    placed = (nodes.join(hot, "parent", "left")
              # Children of hot nodes are done; their own key keeps them apart.
              .withColumn("near", F.when(F.col("hot_upper").isNull() & (F.col("depth") > 0), F.col("parent")).otherwise(F.col("node")))
              .join(other, "near", "left"))
    upper = F.when(F.col("depth") > 0, F.coalesce("hot_upper", "upper", "conv_id"))
    return Trie(placed.select("node", "depth", "conv_id", upper.alias("parent_conv_id"), "n_convs", "n_ends").join(
        summed.drop("conv_id"), "node", "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs",
        F.coalesce("n_children", 1 - F.col("n_ends")).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")), ends)


def subtree_sums(spark: SparkSession, nodes: DataFrame, depth: int) -> DataFrame:
    """(node, n_leaves, saved_tokens) summed over each node's subtree.

    Each round adds the sums of the nodes 1, 2, 4, ... levels below, so the rounds
    grow with the logarithm of the depth, and every join is on a unique key.
    """
    sums, step = nodes, 0
    while 2 ** step < depth:
        lower = sums.select(F.get("above", F.lit(step)).alias("node"), "n_leaves", "saved_tokens").where("node is not null") \
            .groupBy("node").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        sums = store(spark, sums.join(lower, "node", "left").select(
            "node", "above", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens")), "trie-round")
        step += 1
    return sums.select("node", "n_leaves", "saved_tokens")


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of all ids of a node's lists, joined by commas.

    The lists stream through the task that has the node, one at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, part in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(part.encode())
                else:
                    digest.update(b"," + part.encode())
            yield result(done)
        if node is not None:
            yield result([(node, digest.hexdigest())])

    def result(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          names=["node", "ends_sha256"])
    return (ends.repartition("node").sortWithinPartitions("node", "first").select("node", "conv_ids")
            .mapInArrow(run, "node binary, ends_sha256 string"))
