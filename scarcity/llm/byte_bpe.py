"""Byte-level BPE encoding and decoding of texts of any length.

A text is first split into pre-tokens, then each pre-token is encoded. Long
texts are cut into overlapping chunks that are pre-tokenised in parallel. A
split pattern looks only forward, so once two neighbouring chunks agree on one
pre-token border inside their overlap they agree on all later ones: the text is
stitched at such borders, and the pieces between them are encoded in parallel.
A text whose chunks never agree (one giant word, say) is encoded in one piece.
Decoding concatenates the bytes of the tokens, so any text comes back exactly.

Token ids are kept as one binary value: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .token_counts import ship_file

#: Pre-token pattern that the public byte-level rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens that a worker remembers; it starts afresh beyond.
REMEMBERED = 100_000
#: Texts handed back to Spark at a time.
BATCH = 500
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
ROW = "_long_text"


class _Pieces(dict):
    """Token ids of pre-tokens, as bytes, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # What it gets is a pre-token already, so its own pattern takes everything.
        self.encode = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[piece] = np.array(self.encode(piece), dtype="<u4").tobytes()
        return found


@functools.lru_cache(maxsize=2)
def _ranks(file_name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(file_name), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@functools.lru_cache(maxsize=2)
def _pieces(file_name: str) -> _Pieces:
    return _Pieces(_ranks(file_name))


@functools.lru_cache(maxsize=2)
def _token_bytes(file_name: str) -> list[bytes]:
    ranks = _ranks(file_name)
    known = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        known[rank] = token
    return known


def _few(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same values in smaller batches, so that results take little memory at once."""
    for values in batches:
        for start in range(0, len(values), BATCH):
            yield values[start : start + BATCH]


def _encoded(text: Column, name: str, pattern: str) -> Column:
    @F.pandas_udf("binary")
    def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split, ids = regex.compile(pattern).findall, _pieces(name).__getitem__
        for texts in _few(batches):
            yield pd.Series([b"".join(map(ids, split(t))) if t else b"" for t in texts], dtype=object)

    return encode_texts.asNondeterministic()(text)  # so that Spark never runs it twice for a row


def _borders(chunk: Column, pattern: str) -> Column:
    """Pre-token borders in a chunk that follow a visible character; a border after
    white space can depend on what comes next."""

    @F.pandas_udf("array<int>")
    def split_chunks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split = regex.compile(pattern).finditer
        for texts in batches:
            yield pd.Series(
                [np.array([e for m in split(t) if (e := m.end()) < len(t) and not t[e - 1].isspace()], "int32") for t in texts]
            )

    return split_chunks(chunk)


def _encode_long(docs: DataFrame, name: str, pattern: str, text: str, to: str, chunk: int, overlap: int) -> DataFrame:
    """``docs`` have their own number in ROW."""
    n_chars = F.length(text)
    chunks = docs.select(
        ROW, text, F.explode(F.sequence(F.lit(0), ((n_chars - 1) / chunk).cast("int"))).alias("k")
    ).select(
        ROW,
        "k",
        F.greatest(F.col("k") * chunk - overlap, F.lit(0)).alias("start"),
        F.substring(text, F.greatest(F.col("k") * chunk - overlap, F.lit(0)) + 1, F.lit(chunk + 2 * overlap)).alias("part"),
    )
    # Each chunk reports the borders around its first and its last cut.
    found = chunks.repartition(ROW, "k").withColumn("border", _borders(F.col("part"), pattern))
    near = F.explode(F.transform("border", lambda b: b + F.col("start"))).alias("border")
    cut = F.round(F.col("border") / chunk).cast("int")
    agreed = (
        found.select(ROW, "k", near)
        .withColumn("cut", cut)
        .where((F.abs(F.col("border") - F.col("cut") * chunk) < overlap) & (F.col("cut") > 0))
        .groupBy(ROW, "cut", "border")
        .agg(F.count("*").alias("chunks"))
        .where("chunks = 2")
        .groupBy(ROW, "cut")
        .agg(F.min("border").alias("border"))
        .groupBy(ROW)
        .agg(F.sort_array(F.collect_list("border")).alias("borders"))
    )
    cuts = F.when(F.size("borders") == ((n_chars - 1) / chunk).cast("int"), F.col("borders")).otherwise(
        F.array().cast("array<int>")
    )
    pieces = (
        docs.join(agreed, ROW, "left")
        .select(ROW, text, F.concat(F.array(F.lit(0)), F.coalesce(cuts, F.array().cast("array<int>")), F.array(n_chars)).alias("at"))
        .select(ROW, text, "at", F.explode(F.sequence(F.lit(0), F.size("at") - 2)).alias("k"))
        .select(ROW, "k", F.substring(text, F.col("at")[F.col("k")] + 1, F.col("at")[F.col("k") + 1] - F.col("at")[F.col("k")]).alias("part"))
        .repartition(ROW, "k")
        .select(ROW, "k", _encoded(F.col("part"), name, pattern).alias("ids"))
    )
    joined = pieces.groupBy(ROW).agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    whole = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias(to)
    return docs.join(joined.select(ROW, whole), ROW).drop(ROW)


def encode(
    docs: DataFrame,
    ranks: str,
    text: str = "text",
    to: str = "token_ids",
    pattern: str = SPLIT,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add the token ids of every whole text, without special tokens.

    ``ranks`` is the path of a tiktoken rank file. A null text counts as empty and
    has no tokens. Repeated rows stay repeated; a column named like ``to`` is
    replaced. Texts of up to ``chunk_chars`` characters never leave their row.
    """
    name, columns = ship_file(docs, ranks), [c for c in docs.columns if c != to]
    docs = docs.select(*columns)
    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk_chars
    short = docs.where(~is_long).withColumn(to, _encoded(F.col(text), name, pattern))
    # Written once, so that the numbers given to the rows hold for all later steps.
    long = stored(docs.where(is_long).withColumn(ROW, F.monotonically_increasing_id()))
    return short.unionByName(_encode_long(long, name, pattern, text, to, chunk_chars, overlap_chars))


def decode(ids: Column, ranks: str, df: DataFrame) -> Column:
    """The bytes that the token ids stand for (UTF-8 text, if they came from
    ``encode``). Null ids give null; an id that the ranks lack raises an error."""
    name = ship_file(df, ranks)

    @F.pandas_udf("binary")
    def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _token_bytes(name).__getitem__
        for values in _few(batches):
            yield pd.Series(
                [None if v is None else b"".join(map(token, np.frombuffer(v, "<u4").tolist())) for v in values], dtype=object
            )

    return decode_ids(ids)


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
