"""From raw documents to a tokenized training mix, stage by stage.

Every stage is written as Parquet to the shared checkpoint folder and read
again by the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import byte_pairs, line_quality, mixing, near_text, pii
from marquee.llm.common import store
from marquee.llm.jobs import ranks, table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and the documents that fail or lose too much text."""
    return line_quality.kept_documents(docs)


def dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_text.one_of_each_group(spark, docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.masked_documents(docs, pii.trained_field())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to the sources' target weights, in a random order."""
    return mixing.mix_sources(spark, docs, mixing.tempered_weights(docs)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_pairs.encode(docs, ranks(spark))


STAGES = [("quality rules", clean), ("near duplicates", dedup), ("personal data", redact),
          ("source mix", mix), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
