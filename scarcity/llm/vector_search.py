"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells.

With one more coordinate every vector gets the same length, and the largest inner
products become the smallest distances. Queries are grouped by their nearest
pivot. For a group, the summaries of the vectors around each pivot bound how far
the k-th neighbour of any of its queries can be. Only vectors within that bound
are sent to the group, in as many blocks as they fill; each block is searched on its own and the best
results are merged. Bounds only save work: results are exact for any data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Queries around one pivot, and vectors in one block, on average.
GROUP_QUERIES, BLOCK_VECTORS = 512, 8192
#: Their distances and summaries are held by the driver and every task. With more queries, groups grow and are split.
MAX_PIVOTS = 1024


def scaled(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or has
    a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` vectors with the
    largest inner product with each query, other rows only; ties go to the smaller key.

    Queries are the rows for which ``is_query`` holds. Vectors of whole numbers give exact
    scores. Rows without a key or vector take no part; shorter vectors are filled with zeros.
    """
    rows = stored(
        vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
            F.col(key).alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
        )
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    queries, width, longest = rows.agg(F.count_if("asks"), F.max(F.size("v")), F.max(square)).first()
    kind = dict(rows.dtypes)["id"]
    schema = f"query_id {kind}, id {kind}, score double"
    if not queries:
        empty = rows.sparkSession.createDataFrame([], schema)
        return empty.select("query_id", F.lit(1).alias("rank"), F.col("id").alias(key), F.col("score").cast("long").alias("score"))

    def matrix(values: pd.Series) -> np.ndarray:
        table = np.zeros((len(values), width))
        for i, v in enumerate(values):
            table[i, : len(v)] = v
        return table

    def lifted(table: np.ndarray, query: np.ndarray) -> np.ndarray:
        """With the coordinate that makes all lengths equal; 0 for a query."""
        rest = np.sqrt(np.maximum(longest - (table**2).sum(axis=1), 0))
        return np.column_stack([table, np.where(query, 0, rest)])

    groups = min(math.ceil(queries / GROUP_QUERIES), MAX_PIVOTS)
    chosen = rows.where("asks").orderBy(F.xxhash64("id")).limit(groups).select("v").toPandas()["v"]
    pivots = lifted(matrix(chosen), np.ones(len(chosen), bool))

    def distances(points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    @F.pandas_udf("pivot int, distance double")
    def nearest(v: pd.Series, query: pd.Series) -> pd.DataFrame:
        far = distances(lifted(matrix(v), query.to_numpy(bool)))
        best = far.argmin(axis=1)
        return pd.DataFrame({"pivot": best.astype("int32"), "distance": far[np.arange(len(far)), best]})

    placed = rows.select("asks", nearest("v", "asks").alias("at")).select("asks", "at.*")
    reach, members = np.zeros(len(pivots)), np.zeros(len(pivots))
    for r in placed.where("asks").groupBy("pivot").agg(F.max("distance").alias("far"), F.count("*").alias("n")).collect():
        reach[r["pivot"]], members[r["pivot"]] = r["far"], r["n"]
    # The summary of a cell: its vectors nearest to the pivot, one more than asked for, as a query may be among them.
    all_rows = rows.select(nearest("v", F.lit(False)).alias("at")).select("at.*")
    order = Window.partitionBy("pivot").orderBy("distance")
    closest = all_rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).collect()
    between = distances(pivots)
    bounds = np.full(len(pivots), np.inf)
    if len(closest) > k:
        for i in range(len(pivots)):
            upper = sorted(reach[i] + between[i, c["pivot"]] + c["distance"] for c in closest)
            bounds[i] = reach[i] + upper[k]
    bounds = bounds * (1 + 1e-9) + 1e-6 * math.sqrt(longest + 1)  # for rounding
    bounds[members == 0] = -1

    @F.pandas_udf("array<int>")
    def needed_by(v: pd.Series) -> pd.Series:
        near = distances(lifted(matrix(v), np.zeros(len(v), bool))) <= bounds
        return pd.Series([np.flatnonzero(row).astype("int32") for row in near])

    needed = rows.select("id", "v", F.explode(needed_by("v")).alias("pivot"))
    sizes = np.ones(len(pivots))
    for r in needed.groupBy("pivot").count().collect():
        sizes[r["pivot"]] = r["count"]

    def shares(counts: np.ndarray, most: int) -> Column:
        """Into how many shares of about ``most`` rows a group is split."""
        return F.get(F.lit([max(1, math.ceil(n / most)) for n in counts]), F.col("pivot"))

    def every(number: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), number - 1))

    # A crowded group is split, so that no task gets more than a few groups' worth of queries.
    parts, blocks = shares(members, 4 * GROUP_QUERIES), shares(sizes, BLOCK_VECTORS)
    asked = (
        rows.where("asks")
        .select("id", "v", nearest("v", "asks")["pivot"].alias("pivot"))
        .select("id", "v", "pivot", F.pmod(F.xxhash64("id", F.lit(1)), parts).cast("int").alias("part"), every(blocks).alias("block"))
    )
    data = needed.select("id", "v", "pivot", every(parts).alias("part"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        right = right.sort_values("id", ignore_index=True)
        ids, found, table = right["id"].to_numpy(), [], matrix(right["v"]).T
        for start in range(0, len(left), GROUP_QUERIES):
            part = left.iloc[start : start + GROUP_QUERIES]
            for query, scores in zip(part["id"], matrix(part["v"]) @ table, strict=True):
                scores[ids == query] = -np.inf
                enough = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                best = np.flatnonzero((scores >= enough) & (scores > -np.inf))
                best = best[np.argsort(-scores[best], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    keys = ["pivot", "part", "block"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(search, schema)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), F.col("score").cast("long").alias("score"))
