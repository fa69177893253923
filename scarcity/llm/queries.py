"""Runnable jobs over a folder of tables, one per operator.

Each takes the session and the folder, reads one whole table and returns one
row per document or per result. Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names, unless an argument names another.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    centroids,
    collocations,
    language,
    learned_index,
    near_duplicates,
    private_data,
    quality,
    repeated_passages,
    secret_scan,
    source_mix,
    token_counts,
    vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _vocabulary(tokenizers, "word_bpe_49k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes of every document."""
    mixed = source_mix.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ranks = _vocabulary(tokenizers, "byte_bpe_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, ranks).drop("text")
    return encoded.select(
        "doc_id",
        byte_bpe.n_tokens(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks, encoded), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known format, and where."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [secret_scan.number_of(F.col("known"), kind).alias(f"n_{kind}") for kind in secret_scan.FORMATS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.listed(F.col("known")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, by its two-word shingles."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, near_duplicates.Similarity(shingle_words=2))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one, by integer inner product."""
    table = _table(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", vector_search.scaled(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5, "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out)
    model = language.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind in a strict format, and where."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", private_data.find(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        *[private_data.number_of(F.col("strict"), kind).alias(f"n_{kind}") for kind in private_data.KINDS],
        F.sha2(private_data.listed(F.col("strict")), 256).alias("base_sha256"),
        private_data.listed(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat in passages of 400 bytes, with the text that is left and a digest of it."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", "text", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("digest"))
    found = repeated_passages.without_repeats(whole)
    kept = F.coalesce(F.sha2("kept", 256), F.col("digest")).alias("kept_sha256")
    # A cut can split a character; what is left of it shows as a replacement character.
    left = F.coalesce(F.make_valid_utf8(F.col("kept").cast("string")), text).alias("text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", kept, left)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most, from all documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str, seed: int = 2) -> DataFrame:
    """Cluster of every embedding after five rounds around 40 centroids, with how tight each cluster
    and the whole are. ``seed`` decides which vectors are the first centroids."""
    whole = centroids.floored(F.col("embedding"), 256, 64).alias("vector")
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole)
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster(vectors, 40, 5, first)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    tightness = F.sum(F.col("distance").cast("decimal(38, 0)"))
    clusters = found.members.groupBy("cluster").agg(tightness.alias("inertia"))
    total = clusters.agg(F.sum("inertia").cast("long")).scalar()
    # One row for each centroid.
    clusters = clusters.select("cluster", F.col("inertia").cast("long").alias("cluster_inertia"), total.alias("inertia"))
    digest = F.element_at(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster") + 1)
    return found.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty embeddings near every twentieth one, by inner product, from learned partitions."""
    vectors = _table(spark, data_dir, "embeddings")
    return learned_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")
