"""Byte-level BPE for many pieces at once, a transducer for long ones, and a streaming decoder.

Texts are split into pieces. The short ones that are new in a batch are merged
together, one pair of each in a round, and remembered.

A long piece would take too many rounds, so it goes through a transducer that
is built while it runs. Merging pairs by rank gives one token sequence for every
byte string. Each
neighbouring pair in it would be left unmerged on its own, and any sequence
with that property is the result. So the last token of every prefix follows
from the last tokens of shorter prefixes, byte by byte. A state of the
transducer holds what later tokens can still reach back to; tokens are emitted
once all that can follow agrees on them.
"""

from __future__ import annotations

import base64
from bisect import insort
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .common import slices

# Pieces are encoded separately: contractions, words, numbers, marks, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Longer texts are split part by part; a part ends where white space begins, and so where a piece ends.
PART = 1 << 13
PARTS = rf"(?s).{{{PART},}}?\P{{White_Space}}(?!\P{{White_Space}})|.+"
# Texts or parts whose pieces are looked up together.
TOGETHER = 256
# Pieces of at most so many bytes are merged together, with others of about their length.
WIDTHS = (8, 16, 32)
# The automaton and the table of encoded pieces start anew beyond these sizes.
MOST_STATES, MOST_PIECES = 100_000, 250_000
# Tokens that have become certain are emitted after every so many bytes.
LOOKAHEAD = 1024
# Rows handed back at a time; input batches hold far more, and so would take their size again.
OUTPUT_ROWS = 256
NEVER, BLANK = 1 << 40, -1


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file (a line for each token: base64 and rank), read through Spark."""
    return spark.read.format("binaryFile").load(path).first()["content"]


def read_tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token by its rank."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}


class State(dict):
    """The ends of the text that begin a longer token, longest first, each with the token before it.

    Maps the next byte to the state after it and the last token of the text up
    to there; a byte that is new to the state is worked out when it is met.
    """

    __slots__ = ("coder", "live")

    def __init__(self, coder: Transducer, live: tuple[tuple[bytes, bytes], ...]) -> None:
        self.coder, self.live = coder, live

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        step = self[byte] = self.coder.move(self.live, byte)
        return step


class Transducer:
    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {token: rank for rank, token in read_tokens(rank_file).items()}
        self.pairs = Pairs(self.ranks)
        self.grown: tuple[dict, dict] = ({}, {})
        self.pieces = Pieces(self)
        self.restart()

    @cached_property
    def open(self) -> set[bytes]:
        """What begins a longer token."""
        return {t[:n] for t in self.ranks for n in range(1, len(t))}

    def restart(self) -> None:
        self.start = State(self, ((b"", b""),))
        self.states = {self.start.live: self.start}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes the token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def growth(self, token: bytes, side: int) -> tuple[tuple[bytes, int], ...]:
        """How the first (0) or last (1) part of a token grows: each part and the rank of the next merge."""
        known = self.grown[side].get(token)
        if known is None:
            known = ((token, NEVER),)
            if len(token) > 1:
                inner = self.growth(self.halves(token)[side], side)
                known = (*inner[:-1], (inner[-1][0], self.ranks[token]), *known)
            self.grown[side][token] = known
        return known

    def unmerged(self, a: bytes, b: bytes) -> bool:
        """Whether tokens a and b stay as they are when they are neighbours.

        They do unless the parts at their border would merge before either
        part merges with its own side; of equal ranks the left pair is first.
        """
        if not a:
            return True
        left, right = self.growth(a, 1), self.growth(b, 0)
        i = j = 0
        rank = self.ranks.get
        while True:
            (x, own), (y, other) = left[i], right[j]
            across = rank(x + y, NEVER)
            if across < own and across <= other and across != NEVER:
                return False
            if own <= other:
                if own == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def move(self, live: tuple[tuple[bytes, bytes], ...], byte: int) -> tuple[State, bytes]:
        """The state after one more byte, and the last token of the text so far."""
        longer, last, new = [], b"", bytes((byte,))
        for begun, before in live:
            grown = begun + new
            if not last and grown in self.ranks and self.unmerged(before, grown):
                last = grown
            if grown in self.open:
                longer.append((grown, before))
        key = (*longer, (b"", last))
        if key not in self.states:
            self.states[key] = State(self, key)
        return self.states[key], last

    def tokens_of(self, text: bytes) -> list[bytes]:
        """The tokens of one piece."""
        if len(self.states) > MOST_STATES:
            self.restart()
        state, found, ends = self.start, [], []
        for at in range(0, len(text), LOOKAHEAD):
            if at:
                sure = certain(ends, state)
                found += path(ends, sure)
                del ends[:sure]
            for byte in text[at:at + LOOKAHEAD]:
                state, last = state[byte]
                ends.append(last)
        return found + path(ends, len(ends))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        ids: list[list[bytes]] = [[] for _ in texts]
        parts = ((k, part) for k, x in enumerate(texts) for part in parts_of(x))
        for some in batched(parts, TOGETHER):
            for (k, _), packed in zip(some, self.pieces.encode([part for _, part in some])):
                ids[k].append(packed)
        return list(map(b"".join, ids))


def parts_of(text: str) -> Iterator[str]:
    """The text in parts that can be split into pieces on their own."""
    return (part.group() for part in CUTTER.finditer(text)) if len(text) > PART else iter((text,))


class Pairs:
    """The pairs of tokens that merge, and the merging of many short pieces at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.single = np.array([ranks[bytes((k,))] for k in range(256)])
        known = sorted((ranks[t[:n]] << 32 | ranks[t[n:]], rank) for t, rank in ranks.items()
                       for n in range(1, len(t)) if t[:n] in ranks and t[n:] in ranks)
        self.keys, self.made = np.array([*known, (NEVER << 20, NEVER)]).T.copy()
        self.of_bytes = self.merged(self.single[:, None], self.single)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, which is also the merge's rank, or NEVER."""
        key = left << 32 | right
        at = self.keys.searchsorted(key)
        return np.where(self.keys[at] == key, self.made[at], NEVER)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids: each round merges in every piece the first pair of the lowest rank."""
        width = max(map(len, pieces))
        sizes = np.fromiter(map(len, pieces), int, len(pieces))
        held = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        # A blank on either side of the tokens, so that every pair has neighbours.
        done = np.full((len(pieces), width + 2), BLANK)
        done[:, 1:-1] = np.where(np.arange(width) < sizes[:, None], self.single[held], BLANK)
        ids, rows = done, np.arange(len(pieces))
        ranks = np.full((len(pieces), width + 1), NEVER)
        ranks[:, 1:-1] = np.where(np.arange(1, width) < sizes[:, None], self.of_bytes[held[:, :-1], held[:, 1:]], NEVER)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            more = best != NEVER
            if not more.all():
                done[rows[~more], :ids.shape[1]], done[rows[~more], ids.shape[1]:] = ids[~more], BLANK
                ids, ranks, rows, at, best = ids[more], ranks[more], rows[more], at[more], best[more]
            row = np.arange(len(rows))
            ids, ranks = without(ids, row, at + 1), without(ranks, row, at)
            ids[row, at] = best
            ranks[row, at - 1] = self.merged(ids[row, at - 1], best)
            ranks[row, at] = self.merged(best, ids[row, at + 1])
        used = done != BLANK
        packed, ends = done[used].astype("<u4").tobytes(), (4 * used.sum(1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


def without(table: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The table with one value less in each row."""
    keep = np.ones(table.shape, bool)
    keep[row, at] = False
    return table[keep].reshape(len(table), table.shape[1] - 1)


def certain(ends: list[bytes], state: State) -> int:
    """The last place at which a token ends whatever bytes follow."""
    live = [len(ends) - len(begun) for begun, _ in state.live]
    while len(live) > 1:
        far = live.pop()
        far -= len(ends[far - 1])
        if far not in live:
            insort(live, far)
    return live[0]


def path(ends: list[bytes], at: int) -> list[bytes]:
    """The tokens of the first `at` bytes, from the last token of every prefix."""
    out = []
    while at:
        out.append(ends[at - 1])
        at -= len(out[-1])
    return out[::-1]


class Pieces(dict):
    """Packed ids of pieces met before; a new piece of many bytes goes through the transducer."""

    def __init__(self, coder: Transducer) -> None:
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(self.coder.ranks[t].to_bytes(4, "little") for t in self.coder.tokens_of(piece.encode()))
        if len(piece) < 40:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if len(self) > MOST_PIECES:
            self.clear()
        found = [SPLITTER.findall(x) for x in texts]
        ids = list(map(self.get, chain.from_iterable(found)))
        if None in ids:
            unknown = [k for k, x in enumerate(ids) if x is None]
            pieces = list(chain.from_iterable(found))
            new = [(p, p.encode()) for p in {pieces[k] for k in unknown}]
            for least, most in zip((0, *WIDTHS), WIDTHS):
                if some := [(p, raw) for p, raw in new if least < len(raw) <= most]:
                    self.update(zip([p for p, _ in some], self.coder.pairs.encode([raw for _, raw in some])))
            for k in unknown:
                ids[k] = self[pieces[k]]
        rest = iter(ids)
        return [b"".join(islice(rest, len(pieces))) for pieces in found]


SPLITTER, CUTTER = regex.compile(SPLIT), regex.compile(PARTS)


@lru_cache(maxsize=1)
def transducer(ranks: bytes) -> Transducer:
    """The worker's own transducer, kept between tasks."""
    return Transducer(ranks)


@lru_cache(maxsize=1)
def tokens_by_id(ranks: bytes) -> dict[int, bytes]:
    """The worker's own table for decoding, kept between tasks."""
    return read_tokens(ranks)


class Utf8Stream:
    """Decodes bytes as they come; its state is the start of an unfinished character."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                needed = 2 + (lead >= 0xE0) + (lead >= 0xF0)
                cut -= back if needed > back else 0
            if lead < 0x80 or lead >= 0xC0:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


def decoded(ids: bytes, tokens: dict[int, bytes], step: int = 1 << 16) -> str:
    """The text of packed ids, decoded as a stream of blocks of tokens."""
    stream = Utf8Stream()
    numbers = memoryview(ids).cast("I")
    parts = [stream.feed(b"".join(map(tokens.__getitem__, numbers[i:i + step])))
             for i in range(0, len(numbers), step)]
    return "".join(parts) + stream.close()


IDS = ("token_ids", T.BinaryType(), pa.binary())
TEXT = ("decoded", T.StringType(), pa.string())


def _with(docs: DataFrame, source: str, new: tuple[tuple[str, T.DataType, pa.DataType], ...],
          use: Callable[[list], tuple[list, ...]], keep: bool = True) -> DataFrame:
    """`docs` with columns computed from lists of values of `source`; keep = False drops `source`."""
    docs = docs.drop(*[name for name, _, _ in new])
    at = docs.columns.index(source)
    kept = [k for k in range(len(docs.columns)) if keep or k != at]
    fields = [*[docs.schema.fields[k] for k in kept], *[T.StructField(name, kind) for name, kind, _ in new]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, OUTPUT_ROWS):
            columns = [pa.array(values, kind) for values, (_, _, kind) in zip(use(batch.column(at).to_pylist()), new)]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept], *columns], names=[f.name for f in fields])
    return docs.mapInArrow(run, T.StructType(fields))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add `token_ids`: the text's ids, packed as little-endian unsigned 32-bit integers.

    `ranks` is the content of a rank file. No special tokens are recognised. A
    null text counts as empty and has no ids. A column named token_ids is replaced.
    """
    return _with(docs, text, (IDS,), lambda texts: (transducer(ranks).encode_all([x or "" for x in texts]),), keep_text)


def decode(docs: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add `decoded`, the text of packed token ids; null ids give an empty text.

    Bytes that are no UTF-8 become replacement characters; an unknown id is an error.
    """
    return _with(docs, ids, (TEXT,), lambda packed: ([decoded(x or b"", tokens_by_id(ranks)) for x in packed],))


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Replace the text by `token_ids` and by `decoded`, the text that these give, to verify an encoding.

    One Python worker for each task does both, which takes half the memory of `encode` and then `decode`.
    """
    def both(texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        ids = transducer(ranks).encode_all([x or "" for x in texts])
        return ids, [decoded(x, tokens_by_id(ranks)) for x in ids]
    return _with(docs, text, (IDS, TEXT), both, keep=False)
