"""Long-format metric tables from one fused aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metrics_long(
    df: DataFrame, metrics: Mapping[str, Column], name_col: str = "metric", value_col: str = "value"
) -> DataFrame:
    """Evaluate every aggregate in ``metrics`` in a single pass over ``df`` and
    return one row per metric, in the given order."""
    names = list(metrics)
    wide = df.agg(*[expr.alias(f"_m{i}") for i, expr in enumerate(metrics.values())])
    pairs = F.array(
        *[F.struct(F.lit(n).alias(name_col), F.col(f"_m{i}").alias(value_col)) for i, n in enumerate(names)]
    )
    return wide.select(F.inline(pairs))


def stacked_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Row counts of several tables, one row per table."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
