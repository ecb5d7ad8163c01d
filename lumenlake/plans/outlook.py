"""Looking ahead: demand per category, and how long products last until their first claim."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.functions.dates import month_start
from lumenlake.plans.controls import LATEST_SALES_CTE, latest_sales
from lumenlake.plans.retail import Silver, Star, with_silver
from lumenlake.session import ensure_checkpoint_dir, shared_dir

HORIZON = 12


# -- Demand forecast ------------------------------------------------------------------------


def monthly_units(star: Star) -> DataFrame:
    """Units per category and month, with the newest day, of fact rows that have a date and a category."""
    dated = star.fact_sales.where("sale_date is not null and category_key is not null")
    units = dated.groupBy("category_key", month_start("sale_date").alias("month")).agg(
        F.sum("quantity").alias("units"), F.max("sale_date").alias("newest")
    )
    return units.join(star.side("dim_category", "category_key", "category_id"), "category_key").drop("category_key")


def forecast_year(monthly: DataFrame, first: dt.date, years: int) -> DataFrame:
    """Forecast units per category for the twelve months from ``first``, from one or two years before it.

    Season and growth are those of all categories together, which single
    categories sell too little to show. Each past month of a category then
    tells how much the category sells in a year, and the median of these is
    taken, so that a bulk order does not carry over into the forecast.
    """
    begins = F.lit(first)
    categories = monthly.where(F.col("month") < begins).select("category_id").distinct()
    # The past months of every category, with or without sales: a few dozen rows each.
    back = categories.select("category_id", F.explode(F.sequence(F.lit(1), F.lit(years * HORIZON))).alias("back"))
    past = back.select("category_id", F.add_months(begins, -F.col("back")).alias("month"), (F.col("back") > HORIZON).alias("older"))
    past = past.join(monthly, ["category_id", "month"], "left").fillna(0, ["units"])

    all_units = past.groupBy("month", "older").agg(F.sum("units").alias("all_units")).withColumn("of_year", F.month("month"))
    whole = all_units.agg(
        F.sum("all_units").alias("total"),
        F.sum(F.when(F.col("older"), F.col("all_units"))).alias("before"),
        F.sum(F.when(~F.col("older"), F.col("all_units"))).alias("last"),
    ).select("total", F.coalesce(F.try_divide("last", "before"), F.lit(1.0)).alias("growth"))
    season = all_units.groupBy("of_year").agg(F.sum("all_units").alias("in_month")).join(F.broadcast(whole))  # one row
    share = F.when(F.col("in_month") > 0, F.col("in_month") / F.col("total")).otherwise(1 / HORIZON)
    season = F.broadcast(season.select("of_year", "growth", share.alias("share")))

    yearly = F.col("units") / F.col("share") * F.when(F.col("older"), F.col("growth")).otherwise(1.0)
    level = past.withColumn("of_year", F.month("month")).join(season, "of_year").groupBy("category_id").agg(F.median(yearly).alias("level"))
    return level.join(season).select(
        "category_id",
        F.add_months(begins, F.pmod(F.col("of_year") - first.month, F.lit(HORIZON))).alias("month"),
        (F.col("level") * F.col("growth") * F.col("share")).alias("forecast_units"),
    )


def demand_forecast(star: Star) -> DataFrame:
    """Forecast and real units per category and month of the last full year, and forecasts for the next.

    The forecasts of the last year rest only on what was sold before it, so they
    show how far the others can be trusted.
    """
    spark = star.fact_sales.sparkSession
    ensure_checkpoint_dir(spark, shared_dir(spark))
    monthly = monthly_units(star).checkpoint()
    oldest, newest = monthly.agg(F.min("month"), F.max("newest")).first()
    if newest is None:
        return spark.createDataFrame([], "category_id string, month date, units bigint, forecast_units double")
    coming = (newest + dt.timedelta(days=1)).replace(day=1)  # the month after the last full one
    tested = coming.replace(year=coming.year - 1)

    def forecast(first: dt.date) -> DataFrame:
        return forecast_year(monthly.drop("newest"), first, 2 if oldest <= first.replace(year=first.year - 2) else 1)

    back_test = forecast(tested).join(monthly.drop("newest"), ["category_id", "month"], "left").fillna(0, ["units"])
    known = back_test.select("category_id").distinct()
    ahead = forecast(coming).join(known, "category_id", "left_semi").withColumn("units", F.lit(None).cast("long"))
    return back_test.unionByName(ahead).select("category_id", "month", "units", "forecast_units")


# -- Time to the first claim ------------------------------------------------------------------


def claim_survival(silver: Silver, as_of: dt.date | None = None) -> DataFrame:
    """Per product and day after the sale: sales still without a claim, first claims, and the share unclaimed.

    A sale counts once, in its latest version, and is watched until its first
    claim or ``as_of`` (by default the day of the newest arrival). Sales that
    have not been watched for long thus weigh only on the days they were. The
    share is the product-limit estimate.
    """
    if as_of is None:
        as_of = silver.sales.agg(F.to_date(F.max("loaded_at"))).first()[0]
    last = F.lit(as_of).cast("date")
    sales = latest_sales(silver.sales).where("product_id is not null and sale_date is not null").where(F.col("sale_date") <= last)
    claims = silver.warranty.select("sale_id", "claim_date").where(F.col("claim_date") <= last).distinct()
    in_time = F.when(F.col("claim_date") >= F.col("sale_date"), F.col("claim_date"))
    watched = sales.join(claims, "sale_id", "left").groupBy("sale_id", "product_id", "sale_date").agg(F.min(in_time).alias("claimed"))
    day = F.datediff(F.coalesce("claimed", last), "sale_date")
    # One row per product and day, however many sales there are.
    days = watched.groupBy("product_id", day.alias("day")).agg(F.count("claimed").alias("first_claims"), F.count(F.lit(1)).alias("left"))
    later = Window.partitionBy("product_id").orderBy(F.desc("day"))
    earlier = Window.partitionBy("product_id").orderBy("day")
    counted = days.withColumn("at_risk", F.sum("left").over(later)).where("first_claims > 0")
    share = F.product(1 - F.col("first_claims") / F.col("at_risk")).over(earlier)
    return counted.select("product_id", "day", "at_risk", "first_claims", share.alias("unclaimed_share"))


# -- Queries over raw tables ----------------------------------------------------------------------


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand_forecast(Star.from_raw(spark, raw_dir))


def claim_survival_by_product(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return claim_survival(Silver.from_raw(spark, raw_dir), as_of)


# -- Reference SQL (DuckDB) ---------------------------------------------------------------------------

_SURVIVAL_CTES = f"""{LATEST_SALES_CTE}, as_of AS (
    SELECT CAST(max(loaded_at) AS DATE) AS d FROM silver_sales
), days AS (
    SELECT s.sale_id, s.product_id, min(w.claim_date) IS NOT NULL AS claimed,
           CAST(coalesce(min(w.claim_date), any_value(a.d)) - s.sale_date AS INTEGER) AS day
    FROM latest s CROSS JOIN as_of a
    LEFT JOIN silver_warranty w ON w.sale_id = s.sale_id AND w.claim_date >= s.sale_date AND w.claim_date <= a.d
    WHERE s.product_id IS NOT NULL AND s.sale_date <= a.d
    GROUP BY s.sale_id, s.product_id, s.sale_date
), claimed_days AS (
    SELECT product_id, day, count(*) AS first_claims FROM days WHERE claimed GROUP BY product_id, day
), counted AS (
    SELECT c.product_id, c.day, count(*) AS at_risk, any_value(c.first_claims) AS first_claims
    FROM claimed_days c JOIN days d ON d.product_id = c.product_id AND d.day >= c.day GROUP BY c.product_id, c.day
)"""

CLAIM_SURVIVAL_BY_PRODUCT_SQL = with_silver(
    """SELECT a.product_id, a.day, a.at_risk, a.first_claims, product(1 - b.first_claims / b.at_risk ORDER BY b.day) AS unclaimed_share
FROM counted a JOIN counted b ON b.product_id = a.product_id AND b.day <= a.day
GROUP BY a.product_id, a.day, a.at_risk, a.first_claims""",
    _SURVIVAL_CTES,
)
