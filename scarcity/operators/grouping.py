"""Case-insensitive grouping of names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def smallest_spelling(col: Column | str) -> Column:
    """Aggregate: the smallest value of a text column in binary order.

    Written as the minimum of the set of distinct values rather than ``min``:
    a text ``min`` needs a sort-based aggregate over every input row, while a
    set aggregate stays hash-based, and the set only holds the spellings of one
    name (case variants), so it stays small however many rows the group has."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_min(F.collect_set(c))
