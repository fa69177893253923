"""Keep one row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: str, nulls_last_order: Sequence[str], drop_null_key: bool = True
) -> DataFrame:
    """One row per ``key``: the smallest by ``nulls_last_order`` (ascending,
    nulls last), ties broken by the remaining columns ascending, nulls first.

    A grouped ``min`` over a struct of the order and the row, so the map side
    pre-aggregates and a key with very many rows costs no more than any other.
    """
    columns = df.columns
    rest = [c for c in columns if c != key and c not in nulls_last_order]
    fields = []
    for i, c in enumerate(nulls_last_order):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    fields += [F.col(c) for c in rest]
    src = df.where(F.col(key).isNotNull()) if drop_null_key else df
    picked = src.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*[F.col(c) if c == key else F.col(f"_first.{c}").alias(c) for c in columns])
