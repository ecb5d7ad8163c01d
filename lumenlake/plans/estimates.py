"""Approximate aggregates for questions that would otherwise need exact distinct
counts or full sorts at scale.

Both use mergeable sketches (theta sketches and Greenwald-Khanna quantile
summaries) that Spark builds per partition and merges after the shuffle, so a
store or country holding a large share of the rows is summarised map-side and
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.plans import retail
from lumenlake.plans.retail import Star

# Size of the distinct-count sketch as a power of two: up to 8,192 values are counted
# exactly, and more with a standard error of 1.1%, so that 5% is more than four times that.
SKETCH_SIZE = 13
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (NULL its own group), plus exact rows.

    Small groups are exact, as a sketch holds all their values.
    """
    distinct = F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_SIZE))
    return df.groupBy(group).agg(distinct.alias("distinct_sales"), F.count(F.lit(1)).alias("rows"))


def approx_quantiles_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact non-NULL count and approximate p50, p90 and p99 of ``value`` per ``group``."""
    present = df.where(F.col(value).isNotNull())
    quantiles = F.percentile_approx(value, QUANTILES, QUANTILE_ACCURACY)
    return present.groupBy(group).agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q")).select(
        group,
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_sales_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct sale ids per store, with exact row counts."""
    sales = retail.silver_sales(spark, raw_dir)
    return approx_distinct_per_group(sales, "store_id", "sale_id")


def approx_revenue_quantiles_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile revenue per sale row for each store country."""
    star = Star.from_raw(spark, raw_dir)
    stores = star.side("dim_store", "store_key", "country")
    priced = star.fact_sales.select("store_key", "revenue").join(stores, "store_key", "left")
    return approx_quantiles_per_group(priced, "country", "revenue")
