"""Exact date parsing.

Raw dates arrive as text in one agreed layout per table. A value counts as a
date only when it has exactly that layout *and* names a real calendar day;
everything else becomes NULL and the row is kept. ``strict=True`` turns such
values into a job failure instead. Neither mode depends on the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layouts used by the raw tables: (name, full-match regex, where year, month and day begin).
DAY_FIRST = ("dd-MM-yyyy", r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z", (7, 4, 1))
ISO_DATE = ("yyyy-MM-dd", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", (1, 6, 9))


def parse_exact_date(col: Column | str, layout: tuple[str, str, tuple[int, int, int]], strict: bool = False) -> Column:
    """Parse ``col`` with ``layout``; NULL for text of another shape or an impossible day.

    Text of the right shape is put in ISO order and cast, which takes less time than a datetime pattern.
    """
    text = F.col(col) if isinstance(col, str) else col
    name, regex, (year, month, day) = layout
    iso = text
    if layout != ISO_DATE:
        iso = F.concat_ws("-", F.substring(text, year, 4), F.substring(text, month, 2), F.substring(text, day, 2))
    parsed = F.when(text.rlike(regex), iso.try_cast("date"))
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"date not in {name}: "), text)),
    ).otherwise(parsed)


def parse_day_first(col: Column | str, strict: bool = False) -> Column:
    """Sale dates: exactly ``dd-MM-yyyy``."""
    return parse_exact_date(col, DAY_FIRST, strict)


def parse_iso(col: Column | str, strict: bool = False) -> Column:
    """Claim and launch dates: exactly ``yyyy-MM-dd``."""
    return parse_exact_date(col, ISO_DATE, strict)


def coerce_to_date(df: DataFrame, name: str, strict: bool = False) -> Column:
    """A date column from whatever type ``name`` has in ``df``.

    Dates pass through, timestamps are truncated to their calendar day and
    anything else is read as ISO text.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return parse_iso(F.col(name).cast("string"), strict)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (dates or timestamps)."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or ISO text), as written.

    Going through text keeps the value independent of the Python process's
    and the session's time zones.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
