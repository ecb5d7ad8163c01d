"""Product history: every version of a product with the time it was valid.

Snapshots of the products arrive from time to time. Merging one into the stored
history ends the versions that it changes or lacks and starts new ones, so that
a new price no longer erases the old one, and sales can be valued at the price
of their day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.joins import lookup
from lumenlake.sources.lake import Lake

HISTORY_TABLE = "dim_product_history"
VALIDITY = ["valid_from", "valid_to"]
# Storage-only column: the newest snapshot merged so far.
MERGED = "merged_to"


class SnapshotOrderError(ValueError):
    """A snapshot is older than the newest one in the history."""


def without_snapshot(history: DataFrame, day: dt.date) -> DataFrame:
    """The history as it was before the snapshot of ``day``, its newest, was merged."""
    reopened = F.when(F.col("valid_to") == F.lit(day), None).otherwise(F.col("valid_to"))
    return history.where(F.col("valid_from") < F.lit(day)).withColumn("valid_to", reopened)


def merge_versions(history: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """``history`` with the rows of a later snapshot, which has one row per key.

    A version stays open if the snapshot has exactly its row (NULL equal to
    NULL) and otherwise ends on ``day``. All other rows of the snapshot start
    new versions. Columns that only one side has are NULL on the other.
    """
    columns = [c for c in history.columns if c not in VALIDITY]
    columns += [c for c in snapshot.columns if c not in columns]
    ended = history.where("valid_to is not null")
    known = history.where("valid_to is null").withColumnsRenamed({c: f"_{c}" for c in history.columns})
    matches = F.lit(True)
    for column in columns:
        left = F.col(f"_{column}") if column in history.columns else F.lit(None)
        right = F.col(column) if column in snapshot.columns else F.lit(None)
        matches &= left.eqNullSafe(right)
    both = known.withColumn("_open", F.lit(True)).join(snapshot.withColumn("_seen", F.lit(True)), matches, "full")

    def either(column: str) -> Column:
        sides = [f"_{column}"] * (column in history.columns) + [column] * (column in snapshot.columns)
        return F.coalesce(*sides).alias(column)

    current = both.select(
        *map(either, columns),
        F.coalesce("_valid_from", F.lit(day)).alias("valid_from"),
        F.when(F.col("_seen").isNull(), F.lit(day)).alias("valid_to"),
    )
    return ended.unionByName(current, allowMissingColumns=True).select(*columns, *VALIDITY)


def merge_snapshot(lake: Lake, products: DataFrame, day: dt.date, table: str = HISTORY_TABLE) -> None:
    """Merge the products as they are on ``day`` into the stored history.

    Snapshots must come in the order of their days. Merging the newest one again
    replaces what it did before, so a repeat changes nothing and a corrected
    snapshot takes effect.
    """
    lake.finish_rewrite("gold", table)
    merged = F.lit(day).alias(MERGED)
    if not lake.is_complete("gold", table):
        first = products.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})
        lake.write(first.select("*", merged), "gold", table)
        return
    stored = lake.read("gold", table)
    newest = stored.agg(F.max(MERGED)).first()[0]
    if newest and day < newest:
        raise SnapshotOrderError(f"the history has a snapshot of {newest}, which is later than {day}")
    before = without_snapshot(stored.drop(MERGED), day) if day == newest else stored.drop(MERGED)
    lake.rewrite(merge_versions(before, products, day).select("*", merged), "gold", table)


def read_history(lake: Lake, table: str = HISTORY_TABLE) -> DataFrame:
    return lake.read("gold", table).drop(MERGED)


def sales_at_historic_prices(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the list price valid on its day, the revenue at it, and the revenue at today's price.

    The versions of a product are gathered into one row before the join, so a
    sale is never multiplied, and the join is on the product alone: by broadcast
    if the products are few enough, else with very common ones spread over tasks.
    """
    version = F.struct(*VALIDITY, F.col("price").cast("long").alias("price"))
    versions = history.groupBy("product_id").agg(F.collect_list(version).alias("_versions"))
    priced = lookup(sales.select("sale_id", "sale_date", "product_id", "quantity"), versions, "product_id", ["_versions"])
    day = F.col("sale_date")
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= day) & (v["valid_to"].isNull() | (day < v["valid_to"])))
    current = F.filter("_versions", lambda v: v["valid_to"].isNull())
    quantity = F.col("quantity").cast("long")
    return priced.withColumn("price", F.get(valid, 0)["price"]).select(
        "sale_id",
        "sale_date",
        "product_id",
        "quantity",
        "price",
        (quantity * F.col("price")).alias("revenue"),
        (quantity * F.get(current, 0)["price"]).alias("current_revenue"),
    )
