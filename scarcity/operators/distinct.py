"""Several exact distinct counts per group in one pass, without Spark's
Expand rewrite.

Spark plans k distinct aggregates by copying every row k times. Here each row
instead yields one tagged value per distinct column (package, product, name,
...), carrying the row's condition flags. A first, hash-based aggregation
reduces these to one row per (group, column, value), remembering whether any
row with that value met each condition; the second aggregation counts them.
Conditional counts on the same column share its copy, and the first stage
pre-aggregates on the map side, so a group holding a third of all rows costs
one row per distinct value after the first shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarcity.operators.grouping import smallest_spelling


def tagged_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column],
    flags: Mapping[str, Column] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per (``keys``, ``_kind``, ``_value``): ``_kind`` is the position
    of the column in ``columns`` and ``_value`` its non-null text value. For
    each flag, ``_any_<name>`` tells whether any row with that value met it;
    ``extra`` holds further aggregates over those rows (for example row counts
    on a column that is never null)."""
    flags = dict(flags or {})
    tagged = F.array(
        *[F.struct(F.lit(i).alias("_kind"), c.cast("string").alias("_value")) for i, c in enumerate(columns)]
    )
    long = df.select(
        "*", *[cond.alias(f"_f_{name}") for name, cond in flags.items()], F.inline(tagged)
    ).where(F.col("_value").isNotNull())
    aggs = [F.max(F.col(f"_f_{name}")).alias(f"_any_{name}") for name in flags] + list(extra)
    if not aggs:
        return long.select(*keys, "_kind", "_value").distinct()
    return long.groupBy(*keys, "_kind", "_value").agg(*aggs)


def distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, tuple[str, Column | None]],
    spellings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per ``keys``: for each ``name -> (column, condition)`` in ``counts`` the
    number of distinct non-null values of ``column`` among rows where
    ``condition`` holds (all rows when it is None); for each
    ``name -> column`` in ``spellings`` the smallest value of that text column."""
    spellings = dict(spellings or {})
    value_cols = list(dict.fromkeys([c for c, _ in counts.values()] + list(spellings.values())))
    conditions = {name: cond for name, (_, cond) in counts.items() if cond is not None}
    seen = tagged_values(df, keys, [F.col(c) for c in value_cols], conditions)
    outputs = []
    for name, (column, cond) in counts.items():
        is_kind = F.col("_kind") == value_cols.index(column)
        if cond is not None:
            is_kind = is_kind & F.coalesce(F.col(f"_any_{name}"), F.lit(False))
        outputs.append(F.count_if(is_kind).alias(name))
    for name, column in spellings.items():
        outputs.append(
            smallest_spelling(F.when(F.col("_kind") == value_cols.index(column), F.col("_value"))).alias(name)
        )
    return seen.groupBy(*keys).agg(*outputs)
