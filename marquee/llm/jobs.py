"""The package's operators applied to the shared tables, as functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_pairs, importance, line_quality, main_text, mixing, near_text, near_vectors, pii, secrets, url_rules, warc


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def warc_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records, equal ones as revisits, and list the records."""
    return warc.archived_pages(spark, table(spark, base_dir, "pages"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the pattern matches."""
    found = pii.find_pii(table(spark, base_dir, "documents").select("doc_id", "text"), pii.trained_field(), masked=False)
    base = F.filter("pii", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("pii", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(F.col("pii")).alias("spans"))


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_text.near_groups(spark, table(spark, base_dir, "documents"), width=4)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed so that large sources count less than their size."""
    docs = table(spark, base_dir, "documents")
    return mixing.mix_sources(spark, docs, mixing.tempered_weights(docs))


def leaked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of credentials in every document, with counts and a digest of the base rules' matches."""
    found = secrets.find_secrets(spark, table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secrets.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled good."""
    return importance.resample(spark, table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept after line cleaning."""
    return line_quality.clean_lines(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines_removed", "lost_share")


# Which addresses to crawl: host, path and verdict; a longer rule goes before a shorter one.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its own address and those that its html names as the same page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark, table(spark, base_dir, "pages"), rules)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other furniture."""
    return main_text.main_texts(table(spark, base_dir, "pages").select("page_id", "url", "html"))


def ranks(spark: SparkSession) -> bytes:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them."""
    return byte_pairs.encode_and_decode(table(spark, base_dir, "documents").select("doc_id", "text"), ranks(spark)).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    return near_vectors.near_vectors(spark, table(spark, base_dir, "embeddings"))
