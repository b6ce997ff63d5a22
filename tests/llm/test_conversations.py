"""Conversation repair and prefix tries against plain versions; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm import prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest_by_search(codes: str) -> tuple[int, str]:
    """Shortest paths by trying every edit, keeping the best letters for each state."""
    best = {"": (0, "")}
    for code in [*codes, None]:
        for _ in range(4):  # insertions before the turn
            for last, (cost, letters) in list(best.items()):
                role = "a" if last == "u" else "u"
                best[role] = min(best.get(role, (99999, "")), (cost + 2, letters + "I"))
        if code is None:
            return min(best[last] for last in ("", "a") if last in best)
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, letters) in best.items():
            options = [(last, cost + 3, "D")]
            if code != "-":
                options.append(("a" if last == "u" else "u", cost + 2 + code.isupper(), "R"))
                if (last, code.lower()) in FOLLOWS:
                    options.append((code.lower(), cost + code.isupper(), "K"))
            for role, total, letter in options:
                after[role] = min(after.get(role, (99999, "")), (total, letters + letter))
        best = after


def test_auction_finds_the_cheapest_repair():
    rng = random.Random(2)
    for turn in range(1500):
        codes = "".join(rng.choice("-suaxSUAXuaua") for _ in range(rng.randint(0, 9 if turn % 30 else 90)))
        assert turn_repair.cheapest(codes) == cheapest_by_search(codes), codes


def test_long_conversations_take_time_in_proportion():
    codes = "".join("ua"[k % 2] if k % 7 else "-xU"[k % 3] for k in range(3000))
    assert turn_repair.cheapest(codes) == cheapest_by_search(codes)


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And"), (1, 6, "assistant", " \n"),
        (2, None, None, None), (2, 3, "assistant", "So?"), (3, 7, "user", "Only this.")]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, TURNS).withColumns({"phase": F.lit("mine"), "content": F.lit(1)})
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4)], "conv_id long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {1: (2, 1, 1, 1, 1, 9, "KKKDDD", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
            2: (0, 1, 0, 0, 1, 5, "DIK", sha("user:\nassistant:So?")), 3: (0, 0, 0, 0, 0, 2, "KI", sha("user:Only this.\nassistant:")),
            4: (0, 0, 0, 0, 0, 0, "", sha(""))}
    assert {r[0]: tuple(r)[1:] for r in turn_repair.repair_reports(turns, ids).collect()} == want
    fixed = turn_repair.repaired_turns(turns).where("conv_id = 2").orderBy("position").collect()
    assert [tuple(r) for r in fixed] == [(2, 0, "user", "", "I"), (2, 1, "assistant", "So?", "K")]
    assert turn_repair.repair_reports(turns.limit(0)).count() == turn_repair.repaired_turns(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "HOT", 3)
    rng = random.Random(shard)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a b", "c", None])) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, t, "user", "a b") for t in range(40)] + [(101, t, "user", "a b") for t in range(39)] + [(None, 1, "user", "lost")]
    members, ends = defaultdict(list), defaultdict(list)
    paths = defaultdict(tuple)
    for c, _, role, text in rows[:-1]:
        if c not in paths:
            members[()].append(c)
        paths[c] += ((role or "", text or ""),)
        members[paths[c]].append(c)
    paths[200] = ()
    members[()].append(200)
    for c, path in paths.items():
        ends[path].append(c)
    want = []
    for path, those in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        want.append((len(path), those[0], members[path[:-1]][0] if path else None, len(those), len(children), len(leaves), saved,
                     hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest() if ends[path] else None))
    trie = prefix_trie.prefix_trie(spark, spark.createDataFrame(rows, TURNS), spark.createDataFrame([(0,), (200,)], "conv_id long"))
    got = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left").drop("node")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_conversations_give_no_nodes(spark):
    trie = prefix_trie.prefix_trie(spark, spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == prefix_trie.end_digests(trie.ends).count() == 0
