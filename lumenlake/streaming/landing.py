"""Structured Streaming over landing folders.

Every micro-batch is written to a partition of its own, named after the
batch's number. If a stopped stream repeats a batch from its checkpoint, the
partition is replaced, so no row is lost or counted twice. Results do not
depend on how the rows are spread over files and batches, or on their order.

- Sales and claims streams add each micro-batch to the lake as a load: raw
  rows to Bronze, cleaned rows to Silver, dropped rows to the rejects.
- The daily revenue stream keeps units per store, day and product for each
  micro-batch, which are added up and priced on reading. A sale counts when it
  has a sale date and did not land more than ``max_late_days`` after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.functions.dates import days_between
from lumenlake.operators.joins import bounded_broadcast
from lumenlake.plans.refresh import add_load
from lumenlake.plans.retail import clean_sales
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RAW_SCHEMAS

DEFAULT_MAX_LATE_DAYS = 7
PARTIAL_SUMS = (
    "store_id string, sale_date date, product_id string, units bigint, sale_rows bigint, newest_arrival timestamp_ntz"
)


def read_landing(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def process_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand the rows available now to ``process`` in numbered micro-batches, going on from the checkpoint."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_sales_to_silver(
    lake: Lake, landing_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, name: str = "sales-stream"
) -> None:
    """Add the sales that have landed since the last call to the lake.

    ``name`` marks the stream's loads in the lake: use one name per checkpoint.
    """
    stream = read_landing(lake.spark, landing_dir, RAW_SCHEMAS["sale_records"], max_files_per_trigger)
    process_available(stream, lambda rows, number: add_load(lake, f"{name}-{number}", {"sales": rows}), checkpoint)


def stream_claims_to_silver(
    lake: Lake, landing_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, name: str = "claims-stream"
) -> None:
    """Add the warranty claims that have landed since the last call to the lake; see ``stream_sales_to_silver``."""
    stream = read_landing(lake.spark, landing_dir, RAW_SCHEMAS["warranty_claims"], max_files_per_trigger)
    process_available(stream, lambda rows, number: add_load(lake, f"{name}-{number}", {"warranty": rows}), checkpoint)


# -- Daily revenue per store -------------------------------------------------------------


def partial_sums(sale_records: DataFrame, max_late_days: int = DEFAULT_MAX_LATE_DAYS) -> DataFrame:
    """Units and rows per store, day and product of the sales that count, and their newest arrival.

    Sales that do not count lose their date and go after the sums: a filter before them would parse each date anew.
    """
    late = days_between(F.col("loaded_at"), F.col("sale_date")) > max_late_days
    counted = clean_sales(sale_records).withColumn("sale_date", F.when(late, None).otherwise(F.col("sale_date")))
    sums = counted.groupBy("store_id", "sale_date", "product_id").agg(
        F.sum("quantity").alias("units"), F.count("sale_date").alias("sale_rows"), F.max("loaded_at").alias("newest_arrival")
    )
    return sums.where("sale_rows > 0")


def stream_daily_store_revenue(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint: str,
    max_late_days: int = DEFAULT_MAX_LATE_DAYS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Add the partial sums of the sales that have landed since the last call to ``out_path``."""

    def add(rows: DataFrame, number: int) -> None:
        partial_sums(rows, max_late_days).write.mode("overwrite").parquet(f"{out_path}/batch={number}")

    process_available(
        read_landing(spark, landing_dir, RAW_SCHEMAS["sale_records"], max_files_per_trigger), add, checkpoint
    )


def daily_store_revenue(
    spark: SparkSession,
    out_path: str,
    product_prices: DataFrame,
    max_late_days: int = DEFAULT_MAX_LATE_DAYS,
    closed_only: bool = False,
) -> DataFrame:
    """Revenue, units and sale rows per store and day from the stream's partial sums.

    ``product_prices`` is ``(product_id, price)``, one row per product; all days
    are valued at these prices, whenever their sales landed.
    With ``closed_only``, a day appears once the newest arrival is more than
    ``max_late_days`` past it: no sale that lands from then on counts for it.
    """
    sums = spark.read.schema(PARTIAL_SUMS).parquet(out_path)
    if closed_only:
        newest = sums.agg(F.max("newest_arrival").alias("_newest"))
        closed = days_between(F.col("_newest"), F.col("sale_date")) > max_late_days
        sums = sums.join(F.broadcast(newest), closed, "left_semi")  # a single row
    prices = bounded_broadcast(product_prices.select("product_id", "price"))
    priced = sums.join(prices, "product_id", "left").withColumn("revenue", F.col("units") * F.col("price"))
    return priced.groupBy("store_id", "sale_date").agg(
        *(F.sum(column).alias(column) for column in ("revenue", "units", "sale_rows"))
    )
