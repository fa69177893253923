"""Column builders for text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all others in one struct, where their names clash with none that an operator adds."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("_others"))


def unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`packed` made of it."""
    return rows.select(*[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns])
