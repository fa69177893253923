"""Top-k reports with a full tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows along ``order_by``; Spark plans a per-partition
    top-n followed by a merge (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order_by).limit(n)


def rows_of_top_groups(
    df: DataFrame, key: Column, k: int = 10, tie_break: Column | None = None
) -> DataFrame:
    """Rows whose ``key`` is among the ``k`` keys with the most rows (null key
    excluded; ties by key ascending). Counting pre-aggregates per key, and the
    k winning keys are a bounded table, so they are broadcast into a semi-join."""
    keyed = df.withColumn("_group_key", key)
    counts = keyed.where(F.col("_group_key").isNotNull()).groupBy("_group_key").count()
    order = [F.col("count").desc(), (tie_break if tie_break is not None else F.col("_group_key")).asc()]
    top = top_k(counts, k, order).select("_group_key")
    return keyed.join(F.broadcast(top), "_group_key", "left_semi").drop("_group_key")
