"""Text rendering of values for previews, profiles and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Render a value as text: ISO dates and timestamps, plain decimals, NULL kept."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col.isNull(), None).otherwise(col.cast("decimal(38,10)").cast("string"))
    return col.cast("string")


def cut(col: Column, width: int) -> Column:
    """The first ``width`` characters (not bytes) of a text value."""
    return F.substring(col, 1, width)


def joined_row_text(cols: list[Column], sep: str = " | ") -> Column:
    """Values joined by ``sep`` with NULL written as empty text."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
