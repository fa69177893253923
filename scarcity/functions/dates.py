"""Date text parsing. Feeds write dates as text in several shapes; a shape only
counts when the whole text has it and names a real calendar date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each accepted shape: the regular expression the whole text must match, and the
# Spark datetime pattern that then reads it.
DATE_SHAPES = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}

COMPACT = ("yyyyMMdd",)
ISO_THEN_COMPACT = ("yyyy-M-d", "yyyyMMdd")
DURATION_FORMATS = ("yyyyMMdd", "yyyy-M-d", "M/d/yyyy")

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, formats: Sequence[str] = COMPACT) -> Column:
    """The date read with the first format whose shape matches and which names a
    real date (so ``20240230``, ``2023011`` and ``20230115.0`` are null)."""
    c = _col(col)
    parsed = [
        F.when(c.rlike(DATE_SHAPES[f]), F.try_to_date(c, f)) for f in formats
    ]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def _as_date(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def days_active(
    col: Column | str, as_of: dt.date | str | None = None, formats: Sequence[str] = COMPACT
) -> Column:
    """Whole days from the posting date to ``as_of``; negative for later dates,
    null when the text does not parse."""
    return F.datediff(_as_date(as_of), parse_date(col, formats))


def duration_days(
    start: Column | str, end: Column | str, formats: Sequence[str] = DURATION_FORMATS
) -> Column:
    """Days from ``start`` to ``end``, each parsed per row with ``formats``."""
    return F.datediff(parse_date(end, formats), parse_date(start, formats))


def is_malformed_date(col: Column | str) -> Column:
    """Non-empty text that is not exactly eight ASCII digits (shape only)."""
    c = _col(col)
    return c.isNotNull() & (c != "") & ~c.rlike(r"^[0-9]{8}\z")


def utc_month(col: Column | str) -> Column:
    """First day of the calendar month of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_col(col)) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
