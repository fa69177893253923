"""Connected components of a graph of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _contract(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node around it: the larger
    neighbours (``large``), or the smaller ones and the node itself."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    sides = both if large else both.where("v < u")
    least = sides.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    tied = sides.join(least, "u")
    if large:
        tied = tied.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        tied = tied.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v"))
        )
    return tied.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link.

    ``links`` has two columns of ids; a null id or a link to itself is no link. Each
    round roughly halves the distance to the smallest node, so few rounds are needed.
    Rounds are written to the shared folder; only a count and a checksum reach the driver.
    """
    u, v = links.columns
    edges = stored(
        links.where(F.col(u) != F.col(v)).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen, edges = state, stored(_contract(_contract(edges, True), False))
