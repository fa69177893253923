"""Clustering and approximate search of vectors against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scarcity.llm import centroids, vector_search
from scarcity.llm.learned_index import Learning, balanced_parts, nearest_neighbours, neighbour_graph

# Made-up rows without a usable vector.
UNUSABLE = [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


def frame(spark, vectors, extra=UNUSABLE):
    rows = [(i, [float(x) for x in v], "kept") for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, "left out") for i, v in enumerate(extra)]
    return spark.createDataFrame(rows, "id long, v array<double>, cluster string")


def plain_clusters(table, order, k, rounds):
    middles = table[order[:k]].copy()
    for last in [False] * rounds + [True]:
        far = ((table[:, None] - middles) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        for c in set(nearest.tolist()) if not last else ():
            middles[c] = [int(x) // int((nearest == c).sum()) for x in table[nearest == c].sum(axis=0)]
    return nearest.tolist(), far.min(axis=1).tolist(), middles.tolist()


@pytest.mark.parametrize("scale, k", [(3, 5), (100, 8), (10_000_000, 4)])
def test_clusters_match_plain_rounds(spark, scale, k):
    """Small scales bring many ties and repeated vectors."""
    table = np.random.default_rng(k).integers(-scale, scale, (300, 4))
    vectors = frame(spark, table / 2).withColumn("whole", centroids.floored(F.col("v"), 2, 4))
    found = centroids.cluster(vectors, k, 6, -F.col("id"), "whole")
    nearest, far, middles = plain_clusters(table, np.arange(300)[::-1], k, 6)
    members = found.members.orderBy("id").collect()
    assert [r["id"] for r in members] == list(range(300))
    assert ([r["cluster"] for r in members], [r["distance"] for r in members], found.centroids) == (nearest, far, middles)


def test_bounds_spare_most_comparisons(monkeypatch):
    """Old distances must hold, and be of use, when centroids move and come back."""
    rng = np.random.default_rng(0)
    middles = rng.integers(-1000, 1000, (10, 8))
    table = np.repeat(middles, 50, axis=0) + rng.integers(-20, 20, (500, 8))
    cluster, seen, bounds = np.zeros(500, np.int32), np.full(500, -1, np.int32), np.full((500, 10), -1.0)
    compared, plain = [], centroids.squared_distances
    monkeypatch.setattr(centroids, "squared_distances", lambda t, c: compared.append(len(t)) or plain(t, c))
    history = []
    for shift in (0, 30, -30, 30, 0):
        history.append(middles + shift)
        own = centroids.assign(table, cluster, seen, bounds, history)
        far = plain(table, history[-1])
        assert (cluster == far.argmin(axis=1)).all() and (own == far.min(axis=1)).all()
    assert compared[0] == 500 and sum(compared[1:]) == 0


def test_few_or_no_vectors_to_cluster(spark):
    vectors = frame(spark, [[1, 2, 3, 4]] * 2).withColumn("whole", centroids.floored(F.col("v"), 1, 4))
    few = centroids.cluster(vectors, 5, 2, F.col("id"), "whole")
    assert [(r["cluster"], r["distance"]) for r in few.members.collect()] == [(0, 0), (0, 0)] and len(few.centroids) == 2
    none = centroids.cluster(vectors.where("false"), 5, 2, F.col("id"), "whole")
    assert none.members.count() == 0 and none.centroids == []
    assert none.members.columns == few.members.columns


def test_neighbours_reach_the_asked_recall(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(30, 8)) * 4
    table = (middles[rng.integers(30, size=3000)] + rng.normal(size=(3000, 8))).round(3)
    table[:900] = table[0]  # a third of all rows are copies
    vectors = frame(spark, table, [*UNUSABLE, [0.0] * 8]).withColumn("rank", F.lit("clash"))
    how = Learning(part_vectors=150, sample=1500, measured=100)
    found = nearest_neighbours(vectors, F.col("id") % 20 == 0, 10, "id", "v", how).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        part, scores = part.sort_values("rank"), table @ table[query]
        assert part["rank"].tolist() == list(range(1, 11)) and query not in set(part["id"])
        assert np.allclose(part["score"], scores[part["id"]], rtol=1e-12)
        assert sorted(zip(-part["score"], part["id"])) == list(zip(-part["score"], part["id"]))
        scores[query] = -np.inf
        hits += (part["score"] >= np.sort(scores)[-10] - 1e-9).sum()
    assert found["query_id"].nunique() == 150 and hits / 1500 > 0.9


def test_few_or_no_vectors_to_search(spark):
    vectors = frame(spark, [[1, 0, 0, 0], [0, 1, 0, 0], [1, 1, 0, 0]], [*UNUSABLE, [0.0] * 4])
    found = nearest_neighbours(vectors, F.col("id") == 0, 5, "id", "v")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 0.0)]
    assert nearest_neighbours(vectors, F.lit(False), 5, "id", "v").count() == 0
    assert nearest_neighbours(vectors.where("id = 0"), F.lit(True), 5, "id", "v").count() == 0
    assert nearest_neighbours(vectors.where("false"), F.lit(True), 5, "id", "v").count() == 0


def test_parts_are_balanced_and_follow_the_links():
    points = np.repeat(np.eye(6), 40, axis=0) + np.random.default_rng(2).normal(scale=0.05, size=(240, 6))
    graph = neighbour_graph(points, 5)
    part = balanced_parts(graph, 6)
    assert np.bincount(part).max() <= 42
    assert (part[graph] == part[:, None]).mean() > 0.9


@pytest.mark.parametrize("hot", [False, True])
def test_exact_search_over_many_groups_and_blocks(spark, monkeypatch, hot):
    """Bounds, split groups and blocks change nothing, also if a third of all vectors are equal."""
    for name, value in {"GROUP_QUERIES": 5, "BLOCK_VECTORS": 40, "MAX_PIVOTS": 6}.items():
        monkeypatch.setattr(vector_search, name, value)
    r = np.random.default_rng(3)
    centres = r.normal(size=(8, 6)) * 60
    table = np.floor(centres[r.integers(0, 8, 900)] + r.normal(size=(900, 6)) * 4)
    if hot:
        table[::3] = table[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "id long, vector array<double>")
    found = {}
    for row in vector_search.top_k(vectors, F.col("id") % 7 == 0, k=4).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["id"], row["score"]))
    scores = table @ table.T
    for q in range(0, 900, 7):
        best = sorted((-scores[q, i], i) for i in range(900) if i != q)[:4]
        assert sorted(found.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not found
