"""Approximate nearest neighbours over learned partitions.

A sample of the vectors is linked to its nearest neighbours, and that graph is cut into
parts of equal size with few links between them. A small classifier learns which parts hold
the neighbours of a vector. It places every vector in its most probable part, and
sends every query to several probable ones, where true inner products rank what is found.
How many parts a query needs is measured: for a sample of queries, the exact neighbours
among all vectors are looked up first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import is_finite, matrix


@dataclass(frozen=True)
class Learning:
    #: Vectors (about) that the partitions are learned from; all vectors are indexed.
    sample: int = 16_384
    neighbours: int = 10
    #: Vectors in one part, on average, up to the largest number of parts.
    part_vectors: int = 2_000
    most_parts: int = 256
    steps: int = 400
    #: Share of the true neighbours to find, measured on about so many queries.
    recall: float = 0.93
    measured: int = 256


#: Vectors and queries that meet in one task, about.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 2_048


def directions(table: np.ndarray) -> np.ndarray:
    return table / np.sqrt((table**2).sum(axis=1, keepdims=True))


def neighbour_graph(points: np.ndarray, neighbours: int) -> np.ndarray:
    """Row numbers of the nearest other points of each point, by direction."""
    count = min(neighbours, len(points) - 1)
    found = np.empty((len(points), count), np.int64)
    for start in range(0, len(points), 1024):
        near = points[start : start + 1024] @ points.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found[start : start + 1024] = np.argpartition(-near, count - 1, axis=1)[:, :count] if count else 0
    return found


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node, of nearly equal sizes, with most links inside parts.

    Parts first grow along the links; then nodes move to where most of their neighbours
    are, the most attached ones first, as long as there is room.
    """
    n = len(graph)
    room = math.ceil(n / parts * 1.05)
    source, target = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    source, target = np.r_[source, target], np.r_[target, source]
    part, order, reached = np.zeros(n, np.int64), [], np.zeros(n, bool)
    for root in range(n):
        if not reached[root]:
            reached[root], queue = True, [root]
            for node in queue:
                fresh = graph[node][~reached[graph[node]]]
                reached[fresh] = True
                queue += fresh.tolist()
            order += queue
    part[order] = np.arange(n) * parts // n
    for _ in range(rounds):
        links = np.bincount(source * parts + part[target], minlength=n * parts).reshape(n, parts)
        wanted = np.argsort(-links, axis=1, kind="stable")[:, : min(parts, 8)]
        sizes, moved = np.zeros(parts, np.int64), part.copy()
        for node in np.argsort(-links.max(axis=1), kind="stable").tolist():
            choice = next((p for p in wanted[node] if sizes[p] < room), None)
            choice = int(sizes.argmin()) if choice is None else choice
            moved[node] = choice
            sizes[choice] += 1
        if (moved == part).all():
            break
        part = moved
    return part


@dataclass
class Router:
    """A linear classifier: how probable each part is for a vector's neighbours."""

    weights: np.ndarray

    def scores(self, table: np.ndarray) -> np.ndarray:
        return directions(table) @ self.weights[:-1] + self.weights[-1]


def fit_router(points: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int, steps: int) -> Router:
    """Learn, from directions, the shares of a point's neighbourhood that lie in each part."""
    truth = np.zeros((len(points), parts))
    around = np.column_stack([graph, np.arange(len(points))])
    np.add.at(truth, (np.repeat(np.arange(len(points)), around.shape[1]), part[around].ravel()), 1 / around.shape[1])
    table = np.column_stack([points, np.ones(len(points))])
    rng, weights = np.random.default_rng(0), np.zeros((table.shape[1], parts))
    slope, speed = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        rows = rng.integers(len(table), size=min(len(table), 2048))
        guess = table[rows] @ weights
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        now = table[rows].T @ (guess - truth[rows]) / len(rows)
        slope, speed = 0.9 * slope + 0.1 * now, 0.99 * speed + 0.01 * now**2
        weights -= 0.3 * (slope / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
    return Router(weights)


def _exact_parts(indexed: DataFrame, queries: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """``query`` (row number) and ``part`` of the ``k`` nearest vectors of a few queries."""
    asked, ids = matrix(queries["v"], width), queries["id"].to_numpy()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": [], "part": [], "score": []})
        for batch in batches:
            near = asked @ matrix(batch["v"], width).T
            near[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            top = np.argpartition(-near, min(k, len(batch)) - 1, axis=1)[:, :k]
            query = np.repeat(np.arange(len(asked)), top.shape[1])
            found = pd.DataFrame({"query": query, "part": batch["part"].to_numpy()[top.ravel()], "score": near[query, top.ravel()]})
            best = pd.concat([best, found[found["score"] > -np.inf]]).sort_values("score", ascending=False).groupby("query").head(k)
        yield best.astype({"query": "int32", "part": "int32"})

    found = indexed.select("id", "v", "part").mapInPandas(nearest, "query int, part int, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).select("query", "part").toPandas()


def _search(indexed: DataFrame, router: Router, probes: int, width: int, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` best vectors in the ``probes`` most
    probable parts of each query. Crowded parts are searched in blocks, by several tasks."""

    @F.pandas_udf("array<int>")
    def probable(v: pd.Series) -> pd.Series:
        return pd.Series(list((-router.scores(matrix(v, width))).argsort(axis=1, kind="stable")[:, :probes].astype("int32")))

    queries = indexed.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    asked = stored(queries.select("id", "v", F.explode(probable("v")).alias("part")))
    spread = F.monotonically_increasing_id()

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row for each part.
    plan = F.broadcast(blocks(indexed, BLOCK_VECTORS, "data_blocks").join(blocks(asked, BLOCK_QUERIES, "query_blocks"), "part"))
    left = asked.join(plan, "part").withColumn("query_block", (spread % F.col("query_blocks")).cast("int"))
    left = left.withColumn("data_block", F.explode(F.sequence(F.lit(0), F.col("data_blocks") - 1)))
    right = indexed.join(plan, "part").withColumn("data_block", (spread % F.col("data_blocks")).cast("int"))
    right = right.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    keys = ["part", "query_block", "data_block"]

    def search(asking: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(asking) and len(data):
            data = data.sort_values("id", ignore_index=True)
            ids, table = data["id"].to_numpy(), matrix(data["v"], width)
            for start in range(0, len(asking), 256):
                part = asking.iloc[start : start + 256]
                questions = matrix(part["v"], width)
                for query, question, near in zip(part["id"], questions, questions @ table.T, strict=True):
                    near[ids == query] = -np.inf
                    enough = np.partition(near, -k)[-k] if len(near) > k else near.min()
                    # Matrix products round differently from place to place; what may belong to the best is summed anew.
                    close = np.flatnonzero((near >= enough - 1e-9 * max(1.0, abs(enough))) & (near > -np.inf))
                    scores = (table[close] * question).sum(axis=1)
                    best = np.argsort(-scores, kind="stable")[:k]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[close[best]], "score": scores[best]}))
        return pd.concat(found)

    kind = dict(indexed.dtypes)["id"]
    found = (
        left.select("id", "v", *keys)
        .groupBy(*keys)
        .cogroup(right.select("id", "v", *keys).groupBy(*keys))
        .applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "id", vector: str = "vector", how: Learning = Learning()
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of ``k`` vectors with a large inner
    product with each query, largest first, ties to the smaller key; never the query itself.

    Queries are the rows for which ``is_query`` holds. Scores are true inner products in double
    precision. Rows without a key, and vectors that are null or zero or hold null or non-finite
    components, take no part. Shorter vectors are filled up with zeros. A query gets fewer results only
    if there are not more vectors. Repeated rows are found once each, and ask once.
    """
    whole = F.transform(vector, lambda x: x.cast("double"))
    usable = is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull()
    rows = vectors.where(usable).select(F.col(key).alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    kind = dict(rows.dtypes)["id"]
    if not asking:
        return rows.where("false").select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score"))
    # Rows are drawn one by one, so repeated ones don't make the sample larger.
    points = directions(matrix(rows.sample(fraction=min(1.0, how.sample / total), seed=1).select("v").toPandas()["v"], width))
    parts = max(1, min(how.most_parts, total // how.part_vectors, len(points) // (2 * how.neighbours)))
    graph = neighbour_graph(points, how.neighbours)
    router = fit_router(points, graph, balanced_parts(graph, parts), parts, how.steps)

    @F.pandas_udf("int")
    def placed(v: pd.Series) -> pd.Series:
        return pd.Series(router.scores(matrix(v, width)).argmax(axis=1).astype("int32"))

    indexed = stored(rows.withColumn("part", placed("v")))
    few = indexed.where("asks").sample(fraction=min(1.0, how.measured / asking), seed=2).select("id", "v").toPandas()
    probes = parts
    if len(few) and parts > 1:
        truth = _exact_parts(indexed, few, width, k)
        places = (-router.scores(matrix(few["v"], width))).argsort(axis=1).argsort(axis=1)
        needed = np.sort(places[truth["query"], truth["part"]])
        probes = int(needed[math.ceil(how.recall * len(needed)) - 1]) + 1 if len(needed) else 1

    best = _search(indexed, router, probes, width, k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
