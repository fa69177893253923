"""Text normalisation used when staging and grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(col: Column | str) -> Column:
    """Empty string becomes null; every other value is kept as is."""
    c = _col(col)
    return F.when(c != "", c)


def join_list(col: Column | str, sep: str = ";") -> Column:
    """A list as one text cell in list order; an empty list (or one that joins
    to the empty string) gives null."""
    return blank_to_null(F.array_join(_col(col), sep))


def is_blank(col: Column | str) -> Column:
    """Null, or made only of space characters (tabs and other white space are
    not blank)."""
    c = _col(col)
    return c.isNull() | (F.translate(c, " ", "") == "")


def fold_case(col: Column | str, accents: bool = False) -> Column:
    """Case-insensitive comparison key for names and status values. With
    ``accents`` the key also ignores accents (a Unicode collation), at the cost
    of sort-based grouping and joins."""
    c = _col(col)
    return F.collate(c, "UNICODE_CI_AI") if accents else F.lower(c)


def is_current(status: Column | str = "status") -> Column:
    """A notice is current when its lower-cased status is exactly ``current``."""
    return fold_case(status) == "current"
