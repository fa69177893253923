"""Corpus preparation from raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of raw tables, and returns a DataFrame, which is written and read again
before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarcity.llm import byte_bpe, near_duplicates, private_data, quality, source_mix
from scarcity.llm.storage import stored
from scarcity.llm.texts import packed, unpacked


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines.

    Null, empty and very short texts don't pass. Repeated rows are judged alike and stay repeated."""
    return quality.clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without a word, or without an id, resemble nothing and stay."""
    return near_duplicates.without_near_duplicates(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with placeholders for personal data. Null and empty texts stay as they are."""
    redacted = docs.withColumn("text", private_data.redact(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, twice at most.

    Documents without a source form a source of their own; repeated rows count one by one."""
    used = ("doc_id", "source", "text")
    return unpacked(source_mix.emit(source_mix.mix_sources(packed(docs, *used))), docs, *used)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids instead of their text. A null or empty text has no ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs, ranks).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each),
    ("personal data", without_private_data),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
