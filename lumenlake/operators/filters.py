"""Row filters. All are plain predicates, so Spark pushes them into the scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """True when every listed column holds a value."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is NULL."""
    return df.where(all_not_null(columns))
