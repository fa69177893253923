"""Clusters of whole-number vectors around centroids, in exact arithmetic.

Most distances to centroids need not be computed again in every round. A vector keeps
its distances from the last round in which it was compared with all centroids, and the
centroids of every round are kept too. Since then a centroid has moved by the norm of its
total displacement, which is at most the sum of its drifts round by round, and often much
less when it moves back and forth. Loosened by that norm, the old distances still bound
the new ones. Only a vector whose bounds leave its nearest centroid open is compared with
all centroids again, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .vectors import is_finite, matrix

#: Components lie below this in magnitude, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
STATE = "cluster int, distance long, seen int, bounds array<int>"


def floored(vector: Column, scale: int, width: int) -> Column:
    """``floor(scale * x)`` of each component, computed in double precision. Null for vectors
    of another width, with null or non-finite components, or with results too large for
    exact squared distances."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(whole, lambda x: F.abs(x) < LARGEST)
    return F.when((F.size(vector) == width) & is_finite(vector), F.when(small, whole))


@dataclass
class Clustering:
    #: Input columns, ``cluster`` and ``distance``, the squared distance to its centroid.
    members: DataFrame
    #: The final centroids, by their number.
    centroids: list[list[int]]


def squared_distances(table: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Between all rows of two matrices of 64-bit integers."""
    return (table**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * (table @ centroids.T)


def assign(
    table: np.ndarray, cluster: np.ndarray, seen: np.ndarray, bounds: np.ndarray, history: list[np.ndarray]
) -> np.ndarray:
    """Nearest of the latest centroids for each row of ``table``, smaller numbers first.

    ``cluster`` is the one of the round before. ``bounds`` are the distances, rounded down, to all
    centroids in round ``seen``, -1 where there was none. All three are brought up to date in
    place. Returns the squared distance to the nearest centroid.
    """
    now, rows = len(history) - 1, np.arange(len(table))
    centroids = history[-1]
    own = ((table - centroids[cluster]) ** 2).sum(axis=1)
    moved = np.stack([np.sqrt(((centroids - past) ** 2).sum(axis=1)) for past in history])
    least = bounds - np.ceil(moved[seen])
    least[rows, cluster] = np.inf
    # Both sides are whole numbers: a centroid at least one further than the own one can be neither nearer nor tied.
    open_ = np.flatnonzero((seen < 0) | (least.min(axis=1) <= np.ceil(np.sqrt(own))))
    far = squared_distances(table[open_], centroids)
    cluster[open_], own[open_] = far.argmin(axis=1), far.min(axis=1)
    bounds[open_], seen[open_] = np.floor(np.sqrt(far)), now
    return own


def _assigned(history: list[np.ndarray]) -> Callable[..., Column]:
    """A function of vectors and their states that gives their next states."""
    k, width = history[0].shape

    @F.pandas_udf(STATE)
    def assigned(v: pd.Series, state: pd.DataFrame) -> pd.DataFrame:
        cluster, seen = (state[name].to_numpy(np.int32, copy=True) for name in ("cluster", "seen"))
        bounds = matrix(state["bounds"], k).copy()
        distance = assign(matrix(v, width, np.int64), cluster, seen, bounds, history)
        return pd.DataFrame({"cluster": cluster, "distance": distance, "seen": seen, "bounds": list(bounds.astype(np.int32))})

    return assigned


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean of its vectors, rounded down; one without vectors stays."""
    width = centroids.shape[1]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table, cluster = matrix(batch["vector"], width, np.int64), batch["cluster"].to_numpy()
            for c in np.unique(cluster):
                mine = table[cluster == c]
                yield pd.DataFrame({"cluster": c, "place": range(width), "total": mine.sum(axis=0), "size": len(mine)})

    sums = rows.toDF("vector", "cluster").mapInPandas(summed, "cluster int, place int, total long, size long")
    totals = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"), F.sum("size").alias("size"))
    after = centroids.copy()
    for r in totals.collect():  # one row per component of each centroid
        after[r["cluster"], r["place"]] = int(r["total"]) // r["size"]
    return after


def cluster(vectors: DataFrame, k: int, rounds: int, first: Column, vector: str = "vector") -> Clustering:
    """Cluster ``vectors``, arrays of whole numbers of one width, around ``k`` centroids.

    The centroids start as the ``k`` vectors that come first in the order of ``first`` (nulls last; equal
    ones by their components). Each of ``rounds`` rounds gives every vector to the nearest
    centroid, ties to the smaller number, and moves each centroid to the floor of its mean; then
    all are given once more. Rows without a vector are left out. Repeated rows count each time; with fewer
    than ``k`` rows there are fewer centroids, and without rows none. Added names replace existing columns.

    Every round is written to the shared folder. Only the centroids are held on the driver.
    """
    kept = vectors.where(F.col(vector).isNotNull()).drop("cluster", "distance")
    seeds = kept.select(F.col(vector).cast("array<long>").alias("v"), first.alias("o")).orderBy(F.asc_nulls_last("o"), "v").limit(k).collect()
    if not seeds:
        none = kept.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clustering(none, [])
    history = [np.array([r["v"] for r in seeds], np.int64)]
    state, start = "_state", f"named_struct('cluster', 0, 'distance', 0L, 'seen', -1, 'bounds', array_repeat(-1, {len(seeds)}))"
    rows = kept.withColumns({vector: F.col(vector).cast("array<int>"), state: F.expr(start)})
    for _ in range(rounds):
        rows = stored(rows.withColumn(state, _assigned(history)(vector, state)))
        history.append(_moved(rows.select(vector, f"{state}.cluster"), history[-1]))
    found = rows.withColumn(state, _assigned(history)(vector, state)).select(*kept.columns, f"{state}.cluster", f"{state}.distance")
    return Clustering(stored(found), history[-1].tolist())
