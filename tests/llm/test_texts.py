"""Text operators against plain versions on small rows; all texts, names, numbers and secrets are made up."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_pairs, importance, line_quality, mixing, near_text, pii, secrets

DOCS = "doc_id long, text string, source string"
PLAIN = " ".join(f"word{k} goes" for k in range(30)) + "."
ODD = [(None, None, None), (1, None, "a"), (2, "", None), (3, PLAIN, "a"), (3, PLAIN, "a"), (4, " \t\n", "b"),
       (5, "x" * 200_000, "b"), (6, "é ü  😀 " * 20, "b")]


# Columns of a caller that carry names which an operator might use for its own.
MINE = ("found", "key", "size", "weight", "row", "_0", "_1", "_2", "_count", "_mean", "_clean", "_text")


def docs(spark, rows=ODD):
    return spark.createDataFrame(rows, DOCS).withColumns({"kept": F.lit("mine"), **{c: F.lit(c) for c in MINE}})


@pytest.mark.parametrize("rows", [ODD, []])
def test_every_text_operator_takes_odd_rows(spark, rows):
    df = docs(spark, rows)
    labels = spark.createDataFrame([(3, 1), (5, 0), (None, 1)], "doc_id long, quality int")
    field = pii.train(pii.example_lines(64), rounds=5)
    assert line_quality.clean_lines(df).count() == len(rows)
    assert near_text.near_groups(spark, df).count() == len(rows)
    assert secrets.find_secrets(spark, df).count() == len(rows)
    assert pii.find_pii(df, field).count() == len(rows)
    assert importance.resample(spark, df, labels).count() == len(rows)
    assert mixing.mix_sources(spark, df, mixing.tempered_weights(df)).count() >= 0
    assert line_quality.kept_documents(df).columns == df.columns
    assert near_text.one_of_each_group(spark, df).columns == df.columns


def test_columns_of_the_caller_stay(spark):
    df = docs(spark, [(1, PLAIN + " token=abcdefgh12345678", "a")])
    for out in (secrets.find_secrets(spark, df), mixing.mix_sources(spark, df, mixing.tempered_weights(df), budget=9.0),
                line_quality.clean_lines(df), line_quality.kept_documents(df), pii.find_pii(df, pii.Field()),
                near_text.one_of_each_group(spark, df)):
        row = out.first()
        assert [row[c] for c in MINE] == list(MINE) and out.columns[:3] == ["doc_id", "text", "source"]


def test_texts_full_of_secrets_take_time_in_proportion(spark):
    many = 20_000
    row = secrets.find_secrets(spark, docs(spark, [(1, "0123456789abcdef " * many, "a")])).first()
    assert [(s.start, s.end) for s in row.secrets] == [(17 * k, 17 * k + 16) for k in range(many)]


def test_line_quality_counts(spark):
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choice("ab#") + rng.choice("cd") for _ in range(rng.randint(0, 9)))
                       for _ in range(rng.randint(1, 12))) for _ in range(60)]
    for row in line_quality.clean_lines(docs(spark, [(k, t, "s") for k, t in enumerate(texts)])).collect():
        words, seen = row.text.split(), {}
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {p for at in seen.values() if len(at) > 1 for k in at for p in range(k, k + 5)}
        lines = [x for x in row.text.split("\n") if x.strip()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), len(repeated), len(lines) - len(set(lines)), row.text.count("#"))


def test_bad_lines_go_and_poor_texts_are_rejected(spark):
    menu = "home | shop | news | help | about"
    rows = [(1, PLAIN + "\n" + menu + "\nAll rights reserved.", "a"), (2, "\n".join([menu] * 9 + [PLAIN[:60]]), "a")]
    kept = line_quality.kept_documents(docs(spark, rows)).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, PLAIN)]


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randint(0, 9999)}" for _ in range(90)] for _ in range(6)]
    texts = []
    for k in range(240):  # one large family, so that buckets are compared in blocks
        words = list(base[0 if k % 3 else k % 6])
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = f"n{rng.randint(0, 9999)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(86)} for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_text.near_groups(spark, docs(spark, [(k, t, "s") for k, t in enumerate(texts)]))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_only_near_copies_remove_each_other(spark):
    other, third = PLAIN.replace("word", "term"), PLAIN.replace("word", "name")
    rows = [(1, PLAIN, "a"), (3, PLAIN + " end", "b"), (3, other, "c"), (3, third, "d"), (3, third, "d"), (None, other, "e"), (None, "", "f")]
    left = near_text.one_of_each_group(spark, docs(spark, rows)).collect()
    assert sorted(r.source for r in left) == ["a", "c", "d", "f"]
    left = near_text.one_of_each_group(spark, docs(spark, rows[:2] + [(4, other, "c")])).collect()
    assert sorted(r.source for r in left) == ["a", "c"]


def test_mix_reaches_the_target_shares(spark):
    rows = [(k, f"{k:05d}" * 4, "big" if k % 10 else "small") for k in range(20_000)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("none", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(spark, docs(spark, rows), weights)
    counts = dict(mixed.groupBy("source").count().collect())
    assert abs(counts["small"] - 10_000) < 400 and abs(counts["big"] - 10_000) < 400
    assert mixed.exceptAll(mixing.mix_sources(spark, docs(spark, rows), weights)).isEmpty()


def test_secrets_equal_plain_search(spark):
    rng = random.Random(7)
    parts = ["token", "password", "api_key", "=", ": ", "\"", "AKIA", "ABCD1234EFGH5678", "deadbeef01234567", "é ", " ", "secret"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(300)]
    kinds = [("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)),
             ("access", re.compile("AKIA[A-Z0-9]+")), ("hex", re.compile("[0-9a-f]+"))]
    least = {"access": 18, "hex": 16}
    for row in secrets.find_secrets(spark, docs(spark, [(k, t, "s") for k, t in enumerate(texts)])).collect():
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(kinds) for m in p.finditer(row.text)
                      if (len(m[2]) >= 12 if kind == "assign" else len(m[0]) >= least[kind]))
        assert [tuple(s) for s in row.secrets if s.kind in dict(kinds)] == want


def test_field_labels_held_out_lines():
    field, right = pii.trained_field(), 0
    held_out = pii.example_lines(200, seed=99)
    for text, labels in held_out:
        label = pii.decode(field, pii.pa.array([text]))[3].tolist()
        right += label == [pii.LABELS.index(x) for x in labels if x != "other"]
    assert right >= 0.93 * len(held_out)


def test_field_labels_forms_it_has_not_seen(spark):
    """Learned from a table of labelled rows; rows that cannot be used are left out."""
    rows = [(text, labels) for text, labels in pii.example_lines()] + [(None, None), ("two words", ["other"]), ("x", ["name"]), ("", [])]
    field = pii.trained_field(spark.createDataFrame(rows, "text string, labels array<string>"))
    unseen = {"#.###.##.###": "ip", "#### ###### #####": "card", "+### ## ### ####": "phone", "## ## ## ## ##": "phone", "### ### ####": "phone",
              "##w": "other", "#/#/####": "other", "##:##:##": "other", "w:##": "other", "#.###,##": "other", "w#w-##": "other"}
    for form in unseen.items():
        lines = pii.example_lines(60, seed=3, forms=[form])
        found = [pii.decode(field, pii.pa.array([text]))[3].tolist() for text, _ in lines]
        assert sum(f == [pii.LABELS.index(x) for x in labels if x != "other"] for f, (_, labels) in zip(found, lines)) >= 54, form


def test_card_numbers_have_a_valid_check_digit(spark):
    texts = ["pay 4111-1111-1111-1112 now", "pay 4111-1111-1111-1111 now", "call 555-010-7788 now"]
    got = pii.find_pii(docs(spark, [(k, t, "a") for k, t in enumerate(texts)]), pii.trained_field()).collect()
    assert {r.doc_id: [s.kind for s in r.pii] for r in got} == {0: [], 1: ["card"], 2: ["phone"]}


def test_masking_hands_back_a_large_batch_in_parts(spark, monkeypatch):
    """A whole batch of results would take the size of its texts again in every Python worker."""
    df = docs(spark)
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, run, schema: run)
    texts = [f"mail a{k}@example.com now" for k in range(1000)]
    whole = pii.pa.record_batch([pii.pa.array([*map(str, range(1000))]), pii.pa.array(texts)], names=["doc_id", "text"])
    parts = list(pii.find_pii(df.select("doc_id", "text"), pii.Field())(iter([whole])))
    assert max(map(len, parts)) <= 256
    assert [x for part in parts for x in part.column(3).to_pylist()] == ["mail [EMAIL] now"] * 1000


def test_pattern_spans_and_mask(spark):
    text = "é mail ann.b@mail.example.com or +1 (555) 010-7788, 10.0.0.1, card 4111 1111 1111 1111; 300.1.1.1 stays"
    row = pii.find_pii(docs(spark, [(1, text, "a")]), pii.trained_field()).first()
    assert [text[s.start:s.end] for s in row.pii if s.base] == [
        "ann.b@mail.example.com", "+1 (555) 010-7788", "10.0.0.1", "4111 1111 1111 1111"]
    assert row.masked.startswith("é mail [EMAIL] or [PHONE], [IP], card [CARD];")


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(9)
    text = lambda good: " ".join(rng.choice(["sun", "sea", "salt", "wind"] if good else ["$$", "buy", "now", "!!"]) for _ in range(40))
    rows = [(k, text(k % 2), "a") for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, quality int")
    picked = importance.resample(spark, docs(spark, rows), labels).where("kept").collect()
    assert len(picked) == 200 and all(r.doc_id % 2 for r in picked)


def test_encoding_keeps_columns_and_decodes_to_the_text(spark):
    ranks = b"\n".join(byte_pairs.base64.b64encode(bytes([k])) + b" %d" % k for k in range(256))
    both = byte_pairs.encode_and_decode(docs(spark), ranks)
    apart = byte_pairs.decode(byte_pairs.encode(docs(spark), ranks, keep_text=False), ranks)
    assert both.exceptAll(apart.select(*both.columns)).isEmpty() and set(MINE) < set(both.columns)
    assert sorted(r.decoded for r in both.collect()) == sorted(text or "" for _, text, _ in ODD)
    assert byte_pairs.encode_and_decode(docs(spark, []), ranks).isEmpty()


@pytest.mark.parametrize("lookahead", [1, 7, 1024])
def test_byte_pairs_equal_repeated_merging(monkeypatch, lookahead):
    """A tiny vocabulary: the transducer gives what merging by rank gives, and decodes to the text."""
    monkeypatch.setattr(byte_pairs, "LOOKAHEAD", lookahead)
    tokens = [bytes([k]) for k in range(256)] + [b"ab", b"bc", b"aa", b"abc", b"aab", b"aaaa", b"bcbc", b"\xc3\xa9", b"abab"]
    file = b"\n".join(byte_pairs.base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens))
    coder, rng, rank = byte_pairs.Transducer(file), random.Random(1), {t: k for k, t in enumerate(tokens)}
    for _ in range(2000):
        text = "".join(rng.choice("aaabbcé") for _ in range(rng.randint(0, 60)))
        parts = [bytes([b]) for b in text.encode()]
        while True:
            best = min(((rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank), default=None)
            if best is None:
                break
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        packed = coder.encode(text)
        assert packed == b"".join(rank[p].to_bytes(4, "little") for p in parts)
        assert byte_pairs.decoded(packed, byte_pairs.read_tokens(file), step=1) == text


def test_short_pieces_are_merged_together_and_long_texts_in_parts():
    """Ordinary words leave no transducer states behind, and give the same tokens as the transducer."""
    tokens = [bytes([k]) for k in range(256)] + [b"ab", b"bc", b" a", b"aa", b"abc", b"aab", b" ab", b"bcbc", b"\xc3\xa9", b"  ", b"abab"]
    coder = byte_pairs.Transducer(b"\n".join(byte_pairs.base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "a", "b", "c", "é", " ", " ", "  ", "\n", "'s", "7."]) for _ in range(size)) for size in (0, 1, 9, 300, 40_000)]
    texts = [byte_pairs.regex.sub(r"(\p{L}{12})(?=\p{L})", r"\1 ", text) for text in texts]
    packed = [coder.encode(text) for text in texts]
    states = len(coder.states)
    assert states == 1
    rank = {t: k for k, t in enumerate(tokens)}
    for text, ids in zip(texts, packed):
        pieces = byte_pairs.regex.findall(byte_pairs.SPLIT, text)
        assert ids == b"".join(rank[t].to_bytes(4, "little") for p in pieces for t in coder.tokens_of(p.encode()))
