"""Column naming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection."""
    return df.toDF(*[c.lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, matching the old names ignoring case; absent names are skipped."""
    wanted = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*[wanted.get(c.lower(), c) for c in df.columns])


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case, if any."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None
