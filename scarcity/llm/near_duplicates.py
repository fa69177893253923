"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Plain banding needs fresh MinHash
values for every table. Here two small collections of band hashes are made, and
the key of table (i, j) combines entry i of the first with entry j of the
second: 20 band hashes serve 100 tables. Candidates are confirmed on the full sets.

No group of candidates is expanded into all its pairs. Documents with equal sets
are one representative from the start. In each table bucket the members are
compared with two pivots, and the confirmed links are joined to components. Only
where a bucket still spans several components is the rest compared, in blocks, so
no link between candidates is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

BANDS, BAND_ROWS = 10, 3
#: Shingles hashed at once, which bounds a worker's memory for very long texts.
BLOCK = 1 << 14
#: Documents on either side of one comparison within a family.
FAMILY_BLOCK = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, (2 * BANDS * BAND_ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    shingle_words: int = 5
    #: Documents are linked if they share at least this percentage of their shingles (Jaccard).
    percent: int = 80


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text, letters A-Z
    lower-cased; one for the whole text if it has fewer words, none without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    if not size:
        return hashes
    found = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        found = (found ^ (found >> np.uint64(29))) * _MIX + hashes[k : len(hashes) - size + 1 + k]
    return np.unique((found ^ (found >> np.uint64(32))) * _MIX)


def band_hashes(found: np.ndarray) -> np.ndarray:
    """Both collections of band hashes of a non-empty set, one after the other."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), BLOCK):
        part = found[start : start + BLOCK]
        least = np.minimum(least, ((part ^ (part >> np.uint64(31))) * _SEEDS).min(axis=1))
    bands = np.zeros(2 * BANDS, np.uint64)
    for row in least.reshape(2 * BANDS, BAND_ROWS).T:
        bands = (bands ^ (bands >> np.uint64(30)) ^ row) * _MIX
    return bands.view(np.int64)


def _signatures(text: Column, n: int) -> Column:
    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = (shingles(t, n) for t in texts)
            yield pd.DataFrame(
                [(len(s), hashlib.blake2b(s, digest_size=16).digest(), band_hashes(s) if len(s) else None) for s in sets],
                columns=["n_shingles", "digest", "bands"],
            )

    return signed(text)


def _sets(text: Column, n: int) -> Column:
    @F.pandas_udf("binary")
    def made(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, n).tobytes() for t in texts], dtype=object)

    return made(text)


def _similar(a: Column, b: Column, percent: int) -> Column:
    @F.pandas_udf("boolean")
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            answers = []
            for x, y in zip(left, right, strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                answers.append(100 * shared >= percent * (len(both) - shared))
            yield pd.Series(answers, dtype=bool)

    return compared(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("set").alias("set_a"), F.octet_length("set").alias("size_a"))
    right = sets.select(F.col("id").alias("b"), F.col("set").alias("set_b"), F.octet_length("set").alias("size_b"))
    sized = pairs.join(left.select("a", "size_a"), "a").join(right.select("b", "size_b"), "b")
    possible = sized.where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    both = possible.select("a", "b").join(left, "a").join(right, "b")
    return both.where(_similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")


def _shared(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``x`` with all sets in ``y``."""
    rows = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (x, y)]
    both, place = np.unique(np.concatenate([*x, *y]), return_inverse=True)
    columns = place[: len(rows[0])], place[len(rows[0]) :]
    shared = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, len(both), BLOCK):
        tables = []
        for sets, row, column in zip((x, y), rows, columns, strict=True):
            inside = (column >= start) & (column < start + BLOCK)
            table = np.zeros((len(sets), min(BLOCK, len(both) - start)), np.float32)
            table[row[inside], column[inside] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def _links_in_families(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of each family. What stands outside the
    family's largest component is compared with all of the family, block by block;
    each block reports one link from a document to a component."""
    outside = F.col("component") != F.col("largest")
    sizes = families.groupBy("largest").agg(
        F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("all_blocks"),
        F.ceil(F.count_if(outside) / FAMILY_BLOCK).cast("int").alias("outside_blocks"),
    )
    rows = families.join(sizes, "largest").join(sets, "id")

    def dealt(part: DataFrame, own: str, other: str, blocks: str, others: str) -> DataFrame:
        return part.select(
            "largest",
            F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other),
            "id",
            "component",
            "set",
        ).toDF("largest", own, other, "id", "component", "set")  # columns of its own, as both sides come from one table

    x = dealt(rows.where(outside), "x", "y", "outside_blocks", "all_blocks")
    y = dealt(rows.where("outside_blocks > 0"), "y", "x", "all_blocks", "outside_blocks")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            a, b = ([np.frombuffer(s, np.uint64) for s in side["set"]] for side in (left, right))
            shared = _shared(a, b)
            total = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - shared
            linked = (100 * shared.astype(np.int64) >= percent * total.astype(np.int64)) & (
                left["component"].to_numpy()[:, None] != right["component"].to_numpy()
            )
            for i in np.flatnonzero(linked.any(axis=1)):
                reached = right[linked[i]].drop_duplicates("component")
                found += [(left["id"].iloc[i], other) for other in reached["id"]]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = dict(families.dtypes)["id"]
    keys = ["largest", "x", "y"]
    return x.groupBy(*keys).cogroup(y.groupBy(*keys)).applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept`` (whether it is that document).

    A text without words is linked with nothing. Rows without an id are kept, with a
    null component. Rows that share an id are one document with several texts.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = stored(docs.select("id", _signatures(F.col("text"), like.shingle_words).alias("s")).select("id", "s.*"))
    # One representative for each distinct set.
    distinct = (
        signed.where("id is not null and n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first"))
        .select("digest", "first.*")
    )
    distinct = stored(distinct)
    table = F.explode(F.sequence(F.lit(0), F.lit(BANDS * BANDS - 1))).alias("table")
    keys = (
        distinct.select("id", "bands", table)
        .select("id", F.xxhash64(F.get("bands", (F.col("table") / BANDS).cast("int")), F.get("bands", BANDS + F.col("table") % BANDS), "table").alias("bucket"))
        .repartition("bucket")
    )
    pivots = (
        keys.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("id").alias("first"), F.max("id").alias("last"))
        .where("members > 1")
    )
    members = stored(keys.join(pivots, "bucket"))
    pairs = (
        members.select("id", F.explode(F.array("first", "last")).alias("pivot"))
        .where("id != pivot")
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct()
    )
    compared = members.select("id").distinct()
    texts = docs.join(compared, "id", "left_semi").select("id", _sets(F.col("text"), like.shingle_words).alias("set"))
    sets = stored(texts)
    links = stored(_confirmed(pairs, sets, like.percent))
    # Buckets that still hold several components: compare what stands outside the largest one.
    component = connected_components(links)
    placed = (
        members.where("members > 2")
        .select("id", "bucket")
        .join(component, F.col("id") == F.col("node"), "left")
        .select("id", "bucket", F.coalesce("component", "id").alias("component"))
    )
    largest = (
        placed.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.count("*").alias("components"), F.max(F.struct("count", "component"))["component"].alias("largest"))
        .where("components > 1")
    )
    # A family is all that shares an open bucket with one such component.
    families = stored(
        placed.join(largest, "bucket")
        .groupBy("largest", "id", "component")
        .agg(F.lit(1).alias("_"))
        .select("largest", "id", "component")
    )
    more = stored(_links_in_families(families, sets, like.percent))
    if not more.isEmpty():
        component = connected_components(links.union(more))
    found = (
        distinct.select("digest", "id")
        .join(component, F.col("id") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "id").alias("found"))
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return (
        signed.select("id", "n_shingles", "digest")
        .join(found, "digest", "left")
        .select(F.col("id").alias(key), "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents, one of each group of near-duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs, like, key, text).where("not kept").select(F.col(key).alias("_dropped")).distinct()
    return docs.join(dropped, docs[key] == F.col("_dropped"), "left_anti")
