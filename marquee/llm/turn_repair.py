"""Repair of conversations by the cheapest edits, found with an auction algorithm.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn. Keeping, deleting, rewriting and inserting turns are the
arcs of a lattice: how many turns are done, and which role comes next. Every
node has a price, at most its distance to the end. A path grows from the start
along the cheapest arc; where no arc matches the node's price, the price rises
and the path shrinks by a node (Bertsekas, 1991). With the prices settled, the
arcs that match exactly are those of the cheapest repairs, and the first in
letter order is traced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import SPACE_CLASS

# States of a repaired conversation: nothing yet, after a system, a user or an assistant turn.
NEXT = (2, 2, 3, 2)  # the state after the role that must come next
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLE = {2: "user", 3: "assistant"}
DELETE, REROLE, INSERT, CUT = 3, 2, 2, 1  # costs; CUT is that of leaving a truncated turn in
GONE = "-"  # the code of a turn that has to go; others are their role's initial, upper-case if truncated
# Prices are settled for so many turns at a time, last ones first, so the work grows with the length.
STRIDE = 16


class Lattice:
    """Prices over the lattice of one conversation, given as a string of turn codes."""

    def __init__(self, codes: str) -> None:
        self.codes, self.end = codes, 4 * len(codes) + 4
        self.price = [0] * (self.end + 1)
        self.settled = {self.end}

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        """(letter, cost, next node) in letter order; the arc to the end has no letter."""
        at, state = divmod(node, 4)
        if at == len(self.codes):
            if state in (0, 3):
                yield "", 0, self.end
            yield "I", INSERT, 4 * at + NEXT[state]
            return
        code = self.codes[at]
        yield "D", DELETE, node + 4
        yield "I", INSERT, 4 * at + NEXT[state]
        if code != GONE:
            cut = CUT * code.isupper()
            if (kept := KEPT.get((state, code.lower()))) is not None:
                yield "K", cut, 4 * at + 4 + kept
            yield "R", REROLE + cut, 4 * at + 4 + NEXT[state]

    def settle(self, start: int) -> int:
        """Raise prices until that of `start` is its distance to the end."""
        path, price = [start], self.price
        while path[-1] not in self.settled:
            node = path[-1]
            least, best = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        self.settled.update(path)
        return price[start]


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones the first in letter order."""
    lattice = Lattice(codes)
    for at in range(len(codes) - STRIDE, 0, -STRIDE):
        lowest = min(lattice.settle(4 * at + state) for state in range(4))
        first = max(0, at - STRIDE)
        lattice.price[4 * first:4 * at] = [lowest] * (4 * (at - first))  # nothing before is nearer to the end
    node, letters = 0, []
    total = lattice.settle(0)
    while node != lattice.end:
        here = lattice.price[node]
        letter, node = next((x, to) for x, cost, to in lattice.arcs(node) if here == cost + lattice.settle(to))
        letters.append(letter)
    return total, "".join(letters)


# Most conversations are short and alike.
remembered = lru_cache(maxsize=50_000)(cheapest)


class Repair:
    """One conversation: first the codes of its turns are added, then its edited turns are given out."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.codes, self.seen = conv_id, [], set()
        self.low = self.high = self.last_turn = None
        self.distinct = self.illegal = self.blank = self.duplicate = self.truncated = 0
        self.last_role: str | None = None
        self.edits: str | None = None

    def add(self, turn: int | None, role: str, fault: str, content: bytes) -> None:
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.distinct += turn != self.high
            self.high = turn
        initial = role[:1]
        if self.last_role is not None and self.last_role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_role = initial
        again = content in self.seen
        self.seen.add(content)
        self.blank += fault == "blank"
        self.duplicate += again and fault != "blank"
        self.truncated += fault == "truncated" and not again
        code = initial if initial in ("s", "u", "a") else "x"
        self.codes.append(GONE if again or fault == "blank" else code.upper() if fault else code)

    def solve(self) -> None:
        codes = "".join(self.codes)
        self.cost, self.edits = (remembered if len(codes) < 64 else cheapest)(codes)
        self.seen, self.codes, self.done, self.state = set(), [], 0, 0

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns to insert before the next one of the conversation."""
        while self.edits[self.done:self.done + 1] == "I":
            self.done, self.state = self.done + 1, NEXT[self.state]
            yield "I", ROLE[self.state], ""

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The turns that take the place of the next one."""
        yield from self.inserted()
        edit = self.edits[self.done]
        self.done += 1
        if edit == "D":
            return
        self.state = KEPT[self.state, role[0]] if edit == "K" else NEXT[self.state]
        yield edit, role if edit == "K" else ROLE[self.state], text

    def report(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, self.edits)


def _sent(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Every turn twice, its codes before its text, so that a task can choose the edits
    of a conversation first and then pass its texts on without holding them."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    fault = (F.when(~text.rlike(f"[^{SPACE_CLASS}]"), "blank")
             .when(~text.rlike(rf"[.!?][{SPACE_CLASS}]*\z"), "truncated").otherwise(""))
    none = F.lit(None).cast("string")
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    start = F.substring(text, 1, 64)
    both = F.explode(F.array(
        F.struct(F.lit(0).alias("phase"), F.substring(role, 1, 1).alias("role"), fault.alias("text")),
        F.struct(F.lit(1).alias("phase"), role.alias("role"), text.alias("text"))))
    keyed = turns.select("conv_id", "turn", role.alias("by_role"), start.alias("start"), content.alias("content"), both.alias("row"))
    rows = keyed.select("conv_id", "row.phase", "turn", "by_role", "start", "content", "row.role", "row.text")
    if ids is not None:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[2:]]
        rows = rows.unionByName(ids.select("conv_id", F.lit(-1).alias("phase"), *nothing))
    order = ["conv_id", "phase", "turn", "by_role", "start", "content"]
    return (rows.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "phase", "turn", "role", "text", F.when(F.col("phase") == 0, F.col("content")).alias("content")))


def _conversations(batches: Iterator[pa.RecordBatch], finish: Callable[[Repair], None],
                   give: Callable[[Repair, str, str, str], None]) -> Iterator[None]:
    """Run through sorted rows: `give` gets every repaired turn in order, `finish` every conversation
    at its end. Yields after each batch and at the end."""
    now: Repair | None = None

    def close(conversation: Repair) -> None:
        if conversation.edits is None:
            conversation.solve()
        for turn in conversation.inserted():
            give(conversation, *turn)
        finish(conversation)

    for batch in batches:
        for conv_id, phase, turn, role, text, content in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    close(now)
                now = Repair(conv_id)
            if phase == 0:
                now.add(turn, role, text, content)
            elif phase == 1:
                if now.edits is None:
                    now.solve()
                for new in now.edited(role, text):
                    give(now, *new)
        yield
    if now is not None:
        close(now)
        yield


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), role, text and edit.

    `turns` has conv_id, turn, role and text; see `repair_reports` for the rules.
    An edit is K (kept), R (role rewritten) or I (inserted, with an empty text).
    """
    kind = turns.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", kind), T.StructField("position", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("role", "text", "edit")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        place = {"of": None, "next": 0}

        def give(conversation: Repair, edit: str, role: str, text: str) -> None:
            if place["of"] is not conversation:
                place.update({"of": conversation, "next": 0})
            out.append((conversation.conv_id, place["next"], role, text, edit))
            place["next"] += 1
        for _ in _conversations(batches, lambda c: None, give):
            yield _batch(out, schema)
            out.clear()
    return _sent(turns, None).mapInArrow(run, schema)


def repair_reports(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by number, missing numbers first; equal numbers by role, text
    start and a digest. A null role or text counts as empty, a null conv_id as
    one conversation. The first fault of a turn counts: blank (only white space),
    duplicate (role and text occurred before) or truncated (the last visible
    character is none of ".!?").

    A repaired conversation has an optional system turn and then pairs of a user
    and an assistant turn, or no turns at all. Keeping a turn costs nothing,
    rewriting its role 2, inserting an empty turn 2 and deleting one 3; blank and
    duplicate turns have to be deleted, and a truncated one that stays costs 1.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost, audit (the
    edits' initials in order) and repaired_sha256 (of the repaired turns as
    role:text, a line for each). Conversations of `ids` (conv_id) without turns
    are reported as empty. A task holds a few bytes for each turn of one
    conversation at a time, never its texts.
    """
    kind = turns.schema["conv_id"].dataType
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([T.StructField("conv_id", kind), *[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        digest = {"hash": hashlib.sha256(), "between": b""}

        def give(_: Repair, edit: str, role: str, text: str) -> None:
            digest["hash"].update(digest["between"] + f"{role}:{text}".encode())
            digest["between"] = b"\n"

        def finish(conversation: Repair) -> None:
            out.append((*conversation.report(), digest["hash"].hexdigest()))
            digest.update({"hash": hashlib.sha256(), "between": b""})
        for _ in _conversations(batches, finish, give):
            yield _batch(out, schema)
            out.clear()
    return _sent(turns, ids).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    kinds = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds.get(f.dataType)) for c, f in zip(columns, schema.fields)],
                                      names=schema.names)
