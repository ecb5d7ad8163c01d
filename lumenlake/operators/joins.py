"""Lookups, existence flags and anti joins.

Dimension lookups broadcast the dimension only after its row count has been
checked against a bound; beyond the bound both sides are shuffled, and the rows
of very frequent keys are spread over tasks.
Sides that grow with the facts, such as claims, are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that lookups broadcast. Dimension rows are a few
# short strings, so this bound keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000

# A key with a larger share of the rows counts as frequent, and the number of keys tracked to find them.
FREQUENT_SHARE = 1 / 200
TRACKED_KEYS = 4_096
# Rows that take no more than this need no spreading: one task can process them all.
ONE_TASK_BYTES = 128 * 1024 * 1024


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; never counts past the bound."""
    return df.limit(bound + 1).count() <= bound


def rows_within(frames: dict[str, DataFrame], bound: int = BROADCAST_MAX_ROWS) -> dict[str, bool]:
    """For each named frame, whether it has at most ``bound`` rows; one job for all.

    Each frame contributes at most ``bound + 1`` rows to the count, so the
    check never reads more than it needs.
    """
    if not frames:
        return {}
    tagged = [df.limit(bound + 1).select(F.lit(name).alias("_frame")) for name, df in frames.items()]
    counts = reduce(lambda a, b: a.unionByName(b), tagged).groupBy("_frame").count().collect()
    seen = {r["_frame"]: r["count"] for r in counts}
    return {name: seen.get(name, 0) <= bound for name in frames}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its size is proven small, else unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``facts`` by exact equality of ``on``.

    Unmatched and NULL keys get NULL attributes; the fact row count never
    changes because ``dim`` must be unique on ``on``. ``small`` says whether
    ``dim`` is already proven small enough to broadcast; when None its size
    is checked here. A larger ``dim`` is joined by a shuffle that spreads very
    frequent keys over tasks.
    """
    side = dim.select(on, *columns)
    if small is None:
        small = row_count_at_most(side, BROADCAST_MAX_ROWS)
    if small:
        return facts.join(F.broadcast(side), on=on, how="left")
    frequent = frequent_keys(facts, on)
    if not frequent:
        return facts.join(side, on, "left")
    return _spread(facts, frequent, on).join(_copied(side, frequent, on), [on, "_share"], "left").drop("_share")


def frequent_keys(facts: DataFrame, key: str) -> list:
    """The values of ``key`` that hold more than FREQUENT_SHARE of the rows: never more than 1 / FREQUENT_SHARE.

    Found by a sketch that is built map-side, in one scan of the key column and
    without a shuffle of the facts.
    """
    most = round(1 / FREQUENT_SHARE)
    top, rows = facts.agg(F.expr(f"approx_top_k({key}, {most}, {TRACKED_KEYS})"), F.count(F.lit(1))).first()
    return [found["item"] for found in top if found["item"] is not None and found["count"] > rows * FREQUENT_SHARE]


def estimated_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``, made without a job; for stored tables it is near their files' size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(df: DataFrame) -> bool:
    """Whether a single task can process ``df``, by its estimated size."""
    return estimated_bytes(df) <= ONE_TASK_BYTES


def with_match(rows: DataFrame, fewer: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``fewer``.

    Tasks hold only the distinct keys of ``fewer``; ``rows`` stream past them
    and are neither sorted nor held, so ``fewer`` should be the smaller side.
    """
    return rows.join(fewer.select(key).hint("shuffle_hash"), key, "left_semi")


def existence_flag(
    facts: DataFrame, events: DataFrame, key: str, name: str, frequent: Sequence = ()
) -> DataFrame:
    """Add ``name`` = 1 when ``events`` holds any row with the fact's ``key``, else 0.

    Events are first reduced to their distinct keys (map-side partial
    aggregation), so events never multiply fact rows. ``frequent`` names keys
    with very many fact rows (see ``frequent_keys``): their rows are dealt over
    all tasks by the input split they come from, and each task gets its own
    copy of those few event keys.
    """
    keys = events.select(key).where(F.col(key).isNotNull())
    on = [key]
    if frequent:
        facts, keys = _spread(facts, frequent, key), _copied(keys, frequent, key)
        on = [key, "_share"]
    flags = keys.groupBy(*on).agg(F.lit(1).alias(name))
    flagged = facts.join(flags, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))
    return flagged.drop("_share")


def _shares(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _spread(facts: DataFrame, frequent: Sequence, key: str) -> DataFrame:
    """Add ``_share``: rows of frequent keys are dealt over all shares by their input split, others have share 0."""
    split = F.pmod(F.spark_partition_id(), F.lit(_shares(facts)))
    return facts.withColumn("_share", F.when(F.col(key).isin(*frequent), split).otherwise(0))


def _copied(side: DataFrame, frequent: Sequence, key: str) -> DataFrame:
    """The rows of ``side``, those of frequent keys once for every ``_share``."""
    last = F.when(F.col(key).isin(*frequent), _shares(side) - 1).otherwise(0)
    return side.withColumn("_share", F.explode(F.sequence(F.lit(0), last)))


def unmatched(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key is NULL or missing from ``dim`` (an anti join keeps NULL keys)."""
    dim_key = dim_key or fact_key
    keys = dim.select(F.col(dim_key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    keys = bounded_broadcast(keys)
    return facts.join(keys, facts[fact_key] == keys["_dim_key"], "left_anti")


def matched_marker(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    marker: str,
    dim_key: str | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Add boolean ``marker``: whether the fact's key exists in ``dim``.

    Dimension keys are made distinct first, so a repeated dimension key never
    multiplies fact rows. ``small`` says whether ``dim`` is already proven
    small enough to broadcast; when None its size is checked here.
    """
    dim_key = dim_key or fact_key
    keys = (
        dim.select(F.col(dim_key).alias(f"_{marker}_key"))
        .where(F.col(f"_{marker}_key").isNotNull())
        .distinct()
        .withColumn(marker, F.lit(True))
    )
    keys = bounded_broadcast(keys) if small is None else (F.broadcast(keys) if small else keys)
    joined = facts.join(keys, facts[fact_key] == keys[f"_{marker}_key"], "left")
    return joined.drop(f"_{marker}_key").withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
