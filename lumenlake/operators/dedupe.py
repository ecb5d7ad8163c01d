"""Deduplication and repeat detection.

``keep_first_per_key`` uses a ranking that Spark limits per partition before the
exchange (``WindowGroupLimit``), and ``conflicting_versions`` counts map-side, so
a key holding a large share of the rows never sends more than one row per map
partition through the shuffle. ``repeated_rows`` shuffles whole rows once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenlake.operators.joins import estimated_bytes, with_match

# Stored size of the rows that one task counts.
PART_BYTES = 8 * 1024 * 1024


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """One row per key: the first in ``order``.

    The default order is every non-key column in table order, ascending with
    NULLs last, so the survivor is the same in every run and identical repeats
    collapse to one row. Text compares by code point.
    """
    if order is None:
        order = ascending_nulls_last([c for c in df.columns if c not in keys])
    if not order:
        return df.dropDuplicates(list(keys))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each row content that occurs more than once, with its number of copies.

    Rows compare on every column, NULL equal to NULL (grouping semantics). Most
    rows occur once, so counting them before they are shuffled would only make
    each task hold all that it reads. They are dealt over more tasks the more there are.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(estimated_bytes(df) / PART_BYTES))
    return (
        df.repartition(parts, *df.columns)
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def conflicting_versions(
    df: DataFrame, key: str, copies: str = "copies", versions: str = "versions"
) -> DataFrame:
    """Distinct contents of every non-NULL key that arrives with differing content.

    One row per (key, content) with the copies of that content and the number
    of distinct contents of the key. Keys repeated only as identical copies
    are left out.
    """
    # Most keys occur once. Leaving them out first moves their ids only, not their rows twice.
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    contents = (
        with_match(df, repeated, key)
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(copies))
    )
    # Versions per key by a partially aggregated count rather than a window, so
    # a key with very many versions is counted map-side, not in one task. A key has
    # several versions if no single one holds all its copies; asking that way needs
    # the copies on both sides of the join, so that Spark computes the contents once.
    per_key = contents.groupBy(key).agg(
        F.count(F.lit(1)).alias(versions), F.sum(copies).alias("_all"), F.max(copies).alias("_most")
    )
    return contents.join(per_key.where("_all > _most"), key).select(*df.columns, copies, versions)
