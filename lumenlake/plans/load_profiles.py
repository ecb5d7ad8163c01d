"""A stored profile of every load, so that a new load is profiled without reading the old ones.

A load is what a table received in one calendar month. Its profile keeps, for
each column, counts, the smallest and largest value and a sketch of the distinct
values. Sketches of several loads merge into one, which gives distinct values to
date from the stored profiles alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.functions.dates import month_start
from lumenlake.session import new_work_dir
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RawTables

PROFILES_TABLE = "load_profiles"
LAYER = "bronze"

# Binary logarithm of a sketch's size: estimates have a standard error below 1 %.
SKETCH_SIZE = 14


def profile_loads(table_name: str, rows: DataFrame, loaded_at: str = "Loaded_At") -> DataFrame:
    """One row per load and column of ``rows``, from one aggregation over them."""
    month = month_start(F.to_date(loaded_at)).alias("load_month")
    columns = [field for field in rows.schema if field.name != loaded_at]

    def measures(field: T.StructField) -> Column:
        value = F.col(field.name)
        # Sketches pass over empty text, so every value gets a character in front.
        counted = F.concat(F.lit("="), value.cast("string"))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            F.hll_sketch_agg(counted, SKETCH_SIZE).alias("sketch"),
        )

    profiled = rows.groupBy(month).agg(*(measures(field).alias(f"_{i}") for i, field in enumerate(columns)))
    each = F.inline(F.array(*(f"_{i}" for i in range(len(columns)))))
    return profiled.where("load_month is not null").select(F.lit(table_name).alias("table_name"), "load_month", each)


def add_load_profiles(lake: Lake, table_name: str, rows: DataFrame, loaded_at: str = "Loaded_At") -> None:
    """Profile the loads of a table that the lake has no profile of yet, and its newest one, which may have grown.

    ``rows`` is the whole table; only the rows that arrived since the newest
    profiled month began are read.
    """
    if lake.is_complete(LAYER, PROFILES_TABLE):
        newest = lake.read(LAYER, PROFILES_TABLE).where(F.col("table_name") == table_name).agg(F.max("load_month")).first()[0]
        if newest is not None:
            rows = rows.where(F.col(loaded_at) >= F.lit(f"{newest} 00:00:00").cast(rows.schema[loaded_at].dataType))
    profiles = profile_loads(table_name, rows, loaded_at)
    lake.publish(profiles.coalesce(1), LAYER, PROFILES_TABLE, ["table_name", "load_month"])


def load_profiles(lake: Lake) -> DataFrame:
    """The stored profiles, with estimates of each load's distinct values and of those to date."""
    stored = lake.read(LAYER, PROFILES_TABLE)
    to_date = Window.partitionBy("table_name", "column_name").orderBy("load_month")
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(to_date))
    return stored.select(
        "table_name",
        F.col("load_month").cast("date").alias("load_month"),
        "column_name",
        "rows",
        "nulls",
        "min_value",
        "max_value",
        F.hll_sketch_estimate("sketch").alias("distinct_values"),
        merged.alias("distinct_to_date"),
    )


def profile_by_load(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Profile the loads of the raw sales and claims; with a given lake, only those that are new to it."""
    lake, raw = Lake(spark, lake_root or new_work_dir(spark, "profiles")), RawTables(spark, raw_dir)
    add_load_profiles(lake, "sales", raw.sale_records())
    add_load_profiles(lake, "warranty", raw.warranty_claims())
    return load_profiles(lake)
