"""The jobs and the pipeline over small made-up tables; all personal data and secrets in them are invented."""

from __future__ import annotations

import base64
from hashlib import sha256

import pytest

import corpus_pipeline
from marquee.llm import jobs

PROSE = " ".join(f"word{k} goes to the place{k * k}" for k in range(30)) + "."
TEXTS = [PROSE, PROSE + " End.", PROSE.replace("goes", "went") + " Mail ann@mail.example.com now.", None, "é 10.0.0.1, token=abcdefgh12345678"]


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    rows = [(k, text, "en", "web" if k % 2 else None, len(text or "")) for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    tokens = [bytes([k]) for k in range(256)] + [b"th", b"the", b" the"]
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    return str(tmp_path)


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_digests_and_counts(spark, tables):
    at = TEXTS[2].index("ann@")
    pii = {r.doc_id: r for r in jobs.personal_data(spark, tables).collect()}
    assert (pii[2].n_email, pii[2].base_sha256) == (1, digest(f"email:{at}:{at + 20}")) and pii[3].base_sha256 == digest("")
    assert (pii[4].n_ip, pii[4].spans.split(",")[0], pii[4].base_sha256) == (1, "ip:2:10", digest("ip:2:10"))
    found = {r.doc_id: r for r in jobs.leaked_secrets(spark, tables).collect()}
    assert (found[4].n_assign, found[4].base_sha256) == (1, digest("assign:12:34")) and found[0].spans == ""
    coded = {r.doc_id: r for r in jobs.encoded_documents(spark, tables).collect()}
    assert [coded[k].decoded_sha256 for k in range(5)] == [digest(t or "") for t in TEXTS]
    assert (coded[3].n_tokens, coded[3].ids_sha256) == (0, digest(b""))
    near = {r.doc_id: r.component_id for r in jobs.near_documents(spark, tables).collect()}
    assert near == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}
    assert {r.doc_id: r.kept for r in jobs.judged_documents(spark, tables).collect()} == {0: True, 1: True, 2: True, 3: False, 4: False}


def test_pipeline_applies_every_stage(spark, tables, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.mixing, "poisson", lambda mean, draw: corpus_pipeline.mixing.F.lit(1))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(out) == {0, 2} and out[0].text == PROSE
    assert "[EMAIL]" in out[2].text and out[2].n_chars == len(out[2].text)
    assert all(len(r.token_ids) % 4 == 0 and len(r.token_ids) < 4 * len(r.text) for r in out.values())
