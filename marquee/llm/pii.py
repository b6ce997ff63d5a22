"""Personal data in text: exact patterns, and a conditional random field for the rest.

The field labels every word by its shape (letters, digits and marks, runs
shortened) and those of its neighbours. It is trained from a small table of
labelled lines and finds numbers and addresses that the patterns miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import slices, words
from .textbytes import span_hashes, text_bytes, word_bounds

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS, "id")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("rank", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType()),
                                  T.StructField("base", T.BooleanType())]))

SHAPES = 1 << 12
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# Texts searched and handed back at a time; their runs are decoded together.
ROWS = 256


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[::-1]]
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the leftmost matches of each kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for rank, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (rank == 3 or luhn(digits)):
                found.append((m.start(), rank, m.end()))
    return sorted(found)


# --- the field -------------------------------------------------------------

CLASS = np.arange(256, dtype=np.uint8)
CLASS[48:58] = ord("d")
CLASS[65:91] = ord("X")
CLASS[97:123] = ord("x")
CLASS[128:] = ord("x")


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shape number of every word, and a number for how many digits it has."""
    kind = CLASS[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[starts] = True
    place = np.concatenate([[0], np.cumsum(new)])
    shape = span_hashes(kind[new], place[starts], place[ends]) % np.uint64(SHAPES)
    total = np.concatenate([[0], np.cumsum(kind == ord("d"))])
    digits = np.searchsorted([1, 2, 3, 4, 5, 8, 10, 14, 17, 20], total[ends] - total[starts], side="right")
    return shape.astype(np.int64), digits


class Field:
    """Weights of a linear-chain field; a text is framed by words labelled `other`."""

    def __init__(self) -> None:
        k = len(LABELS)
        self.shape, self.before, self.after = (np.zeros((SHAPES, k)) for _ in range(3))
        self.digits, self.step = np.zeros((11, k)), np.zeros((k, k))

    def scores(self, shape: np.ndarray, digits: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self.shape[shape] + self.digits[digits] + self.before[before] + self.after[after]


def train(lines: list[tuple[str, list[str]]], rounds: int = 150, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit a field to lines (text, a label for every word) by gradient ascent on their likelihood."""
    field, k = Field(), len(LABELS)
    longest = max(len(labels) for _, labels in lines)
    x = np.zeros((4, len(lines), longest), np.int64)
    truth, real = np.zeros((len(lines), longest), np.int64), np.zeros((len(lines), longest), bool)
    for row, (text, labels) in enumerate(lines):
        data, offsets = text_bytes(pa.array([text]))
        shape, digits = features(data, *word_bounds(data, offsets))
        n = len(labels)
        x[:, row, :n] = shape, digits, np.append(0, shape[:-1]), np.append(shape[1:], 0)
        truth[row, :n] = [LABELS.index(v) for v in labels]
        real[row, :n] = True
    tables = (field.shape, field.digits, field.before, field.after, field.step)
    squares = [np.full_like(t, 1e-6) for t in tables]
    gold = np.eye(k)[truth]
    lse = lambda v, axis: (m := v.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(v - m).sum(axis=axis))
    for _ in range(rounds):
        e = np.where(real[..., None], field.scores(*x), np.where(np.arange(k) == 0, 0.0, -1e4))
        forward, backward = np.zeros_like(e), np.zeros_like(e)
        forward[:, 0] = e[:, 0] + field.step[0]
        backward[:, -1] = field.step[:, 0]
        for t in range(1, longest):
            forward[:, t] = e[:, t] + lse(forward[:, t - 1, :, None] + field.step, 1)
            back = longest - 1 - t
            backward[:, back] = lse(field.step + (e[:, back + 1] + backward[:, back + 1])[:, None], 2)
        whole = lse(forward[:, -1] + field.step[:, 0], 1)
        gap = (gold - np.exp(forward + backward - whole[:, None, None])) * real[..., None]
        moves = np.exp(forward[:, :-1, :, None] + field.step + (e + backward)[:, 1:, None] - whole[:, None, None, None])
        both = (real[:, :-1] & real[:, 1:])[..., None, None]
        steps = ((gold[:, :-1, :, None] * gold[:, 1:, None] - moves) * both).sum(axis=(0, 1))
        for table, square, index in zip(tables, squares, (*x, None)):
            slope = steps if index is None else np.zeros_like(table)
            if index is not None:
                np.add.at(slope, index.ravel(), gap.reshape(-1, k))
            slope = slope / len(lines) - decay * table
            square += slope ** 2
            table += rate * slope / np.sqrt(square)
    return field


def decode(field: Field, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Best labels by Viterbi: text number, start and end byte, and label of each word that has one.

    A word whose score for `other` leads every other label by more than its two
    transitions can make up is `other` in every best path, so only the runs
    between such words are decoded, all of them side by side.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none, none, none
    shape, digits = features(data, starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    same = owner[1:] == owner[:-1]
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = np.where(same, shape[:-1], 0), np.where(same, shape[1:], 0)
    score = field.scores(shape, digits, before, after)
    into, out = field.step - field.step[:, :1], (field.step - field.step[0]).T
    lead = score[:, :1] - score[:, 1:]
    open_ = np.flatnonzero((lead <= (into.max(axis=0) + out.max(axis=0))[1:]).any(axis=1))
    for _ in range(3):  # next to a word known to be `other`, only that transition counts
        alone = np.diff(open_, prepend=-2) > 1, np.diff(open_, append=len(starts) + 1) > 1
        gain = sum(np.where(edge[:, None], t[0], t.max(axis=0)) for edge, t in zip(alone, (into, out)))
        open_ = open_[(lead[open_] <= gain[:, 1:]).any(axis=1)]
    if not len(open_):
        return none, none, none, none
    first = np.ones(len(open_), bool)
    first[1:] = (np.diff(open_) > 1) | (owner[open_[1:]] != owner[open_[:-1]])
    begin = np.flatnonzero(first)
    size = np.diff(np.append(begin, len(open_)))
    order = np.argsort(-size, kind="stable")
    begin, size = open_[begin[order]], size[order]
    best, came = score[begin] + field.step[0], []
    for t in range(1, int(size[0])):
        n = int(np.searchsorted(-size, -t, side="left"))
        paths = best[:n, :, None] + field.step
        came.append(paths.argmax(axis=1).astype(np.int8))
        best[:n] = paths.max(axis=1) + score[begin[:n] + t]
    label, state = np.zeros(len(starts), np.int64), (best + field.step[:, 0]).argmax(axis=1)
    for t in range(int(size[0]) - 1, -1, -1):
        n = int(np.searchsorted(-size, -t, side="left"))
        label[begin[:n] + t] = state[:n]
        if t:
            state[:n] = came[t - 1][np.arange(n), state[:n]]
    hit = np.flatnonzero(label)
    return owner[hit], starts[hit] - offsets[owner[hit]], ends[hit] - offsets[owner[hit]], label[hit]


# How personal data and what looks like it are written; `#` stands for a digit, `w` for a word and `W` for a capital.
FORMS = (
    ("w.w@w.w", "email"), ("w##@w.w.w", "email"), ("w@w.w,", "email"), ("w_w@w-w.w", "email"),
    ("##.##.##.##", "ip"), ("###.#.##.#", "ip"), ("#### #### #### ####", "card"), ("################", "card"),
    ("####-####-####-####", "card"), ("+# (###) ###-####", "phone"), ("+## ### ### ####", "phone"),
    ("(###) ###-####", "phone"), ("###-###-####", "phone"), ("###-##-####", "id"), ("###-##-####.", "id"),
    ("#.#", "other"), ("#.#.", "other"), ("#.", "other"), ("####", "other"), ("##:##", "other"), ("#,###", "other"),
    ("####-##-##", "other"), ("w=#w##w#", "other"), ("w##w##w##w##", "other"), ("$#.##", "other"), ("##%", "other"),
    ("WWW##W#WW", "other"), ("w/w", "other"), ("(w)", "other"), ("w-w", "other"), ("\"#w##w#\"", "other"), ("##", "other"))


def example_lines(count: int = 600, seed: int = 5, forms: Sequence[tuple[str, str]] = FORMS) -> list[tuple[str, list[str]]]:
    """Labelled lines made by rule: invented words around invented numbers of the given forms."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("aeinorstl"), rng.integers(2, 8)))
    lines = []
    for turn in range(count):
        form, label = forms[turn % len(forms)]
        text = re.sub("[w#W]", lambda m: {"w": word(), "#": str(rng.integers(10)), "W": "K"}[m[0]], form)
        left, right = ([word() + rng.choice(["", "", ",", "."]) for _ in range(rng.integers(0, 4))] for _ in range(2))
        lines.append((" ".join([*left, text, *right]),
                      ["other"] * len(left) + [label] * len(text.split(" ")) + ["other"] * len(right)))
    return lines


def find_pii(docs: DataFrame, field: Field, text: str = "text", masked: bool = True) -> DataFrame:
    """Add `pii`, the spans (start, rank, end, kind, base) of each whole text, and `masked`.

    Offsets count code points, end exclusive; spans are ordered by start, then by
    kind. Those of the patterns have base = true and are always there; those of
    the field are added where they overlap none of them. In `masked` every span
    is replaced by its kind in brackets; of overlapping spans the first names the
    whole stretch. A null text has no spans and stays null. Columns named pii
    and masked are replaced. With masked = False neither `masked` nor the text
    itself is returned, which saves moving the texts.
    """
    docs = docs.drop("pii", "masked")
    at = docs.columns.index(text)
    kept = [k for k, c in enumerate(docs.columns) if masked or c != text]
    new = [T.StructField("pii", SPANS)] + [T.StructField("masked", T.StringType())] * masked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            texts = batch.column(at).to_pylist()
            found = [pattern_spans(x) if x else [] for x in texts]
            more: dict[int, list[tuple[int, int, int]]] = {}
            for row, start, end, label in zip(*(v.tolist() for v in merged(*decode(field, batch.column(at))))):
                raw = texts[row].encode()
                s = len(raw[:start].decode())
                held = raw[start:end].decode()
                lead = len(held) - len(held.lstrip(".,;:!?\"'<>[]{}"))
                held = held.strip(".,;:!?\"'<>[]{}")
                span = (s + lead, label - 1, s + lead + len(held))
                right = plausible(LABELS[label], held)
                if held and right and all(b[2] <= span[0] or span[2] <= b[0] for b in found[row]):
                    more.setdefault(row, []).append(span)
            spans = [sorted([(*s, LABELS[s[1] + 1], True) for s in base] + [(*s, LABELS[s[1] + 1], False) for s in more.get(row, ())])
                     for row, base in enumerate(found)]
            rows = [[dict(zip(("start", "rank", "end", "kind", "base"), s)) for s in each] for each in spans]
            arrow = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                                        ("kind", pa.string()), ("base", pa.bool_())]))
            columns = [batch.column(k) for k in kept] + [pa.array(rows, arrow)]
            if masked:
                columns.append(pa.array([mask(x, s) for x, s in zip(texts, spans)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)
    names = [*[docs.columns[k] for k in kept], *[f.name for f in new]]
    return docs.mapInArrow(run, T.StructType([*[docs.schema.fields[k] for k in kept], *new]))


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join neighbouring words of one label into one span."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (label[1:] != label[:-1]) | (start[1:] - end[:-1] > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1 if len(first) else first
    return owner[first], start[first], end[last], label[first]


def mask(text: str | None, spans: list[tuple]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for start, _, end, kind, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def plausible(label: str, text: str) -> bool:
    """Whether words that the field labels can be that at all: only addresses hold
    letters, a card number passes its check digit, a phone number has 7 to 15 digits."""
    digits = re.sub("[^0-9]", "", text)
    if label == "email":
        return "@" in text
    if re.search("[^\\W\\d_]", text):
        return False
    return {"card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 7 <= len(digits) <= 15}.get(label, True)


# A field is fitted to at most so many labelled lines, which the driver holds.
MOST_LINES = 20_000


def trained_field(labelled: DataFrame | None = None, most: int = MOST_LINES) -> Field:
    """A field fitted to `labelled`: text, and labels with one of LABELS for each of its words.

    Of more than `most` rows, those of the smallest hashes are taken. Rows with
    a null, or with another number of labels than words, are left out. Without
    a table the field learns from `example_lines`.
    """
    if labelled is None:
        return train(example_lines())
    fit = labelled.where((F.size("labels") == F.size(words(F.col("text")))) & (F.size("labels") > 0)
                         & F.forall("labels", lambda x: F.coalesce(x.isin(*LABELS), F.lit(False))))
    return train([(r.text, r.labels) for r in fit.select("text", "labels").orderBy(F.xxhash64("text"), "text").limit(most).collect()])


def masked_documents(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """`docs` with personal data masked in the text; a column n_chars gets the new length."""
    new = {text: F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return find_pii(docs.drop("pii", "masked"), field, text).select(*[
        new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns if c not in ("pii", "masked")])
