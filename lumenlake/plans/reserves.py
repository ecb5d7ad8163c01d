"""Warranty reserve: claims still to come on sales already made, and what they will cost.

Claims arise over more than a year after a sale, and costs become known some
weeks after a claim. Both follow a run-off pattern, which is learned from all
past cases: how much arises per day of age, among those cases that have reached
that age. A case that is still young is then expected to bring what older ones
brought later. Each category is scaled by how its own past compares with the
pattern, and less so the less it has seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.operators.joins import lookup
from lumenlake.plans.controls import LATEST_SALES_CTE, latest_sales
from lumenlake.plans.retail import Silver, build_dim_category, build_dim_product, product_lookup, with_star
from lumenlake.session import ensure_checkpoint_dir, shared_dir

# A category's own past weighs as much as the common pattern once it has had this many events.
PRIOR_EVENTS = 50


def run_off(cases: DataFrame, events: DataFrame) -> DataFrame:
    """What cases bring in all and what is still to come, per category.

    ``cases`` has ``category_id``, ``age`` and ``cases``; ``events`` has
    ``category_id``, the ``age`` at which they arose, ``events`` and ``amount``.
    Returns ``category_id``, ``to_come`` for its present cases and ``per_case``,
    the whole amount that a new case will bring. Both tables hold one row per
    category and day, so the pattern over all ages is a small table.
    """
    by_age = cases.select("age", "cases", F.lit(0).alias("amount")).unionByName(events.select("age", F.lit(0).alias("cases"), "amount"))
    by_age = by_age.groupBy("age").agg(F.sum("cases").alias("cases"), F.sum("amount").alias("amount"))
    every = Window.partitionBy(F.lit(0))  # as many rows as there are days
    reached = F.sum("cases").over(every.orderBy(F.desc("age")))
    rate = by_age.select("age", F.coalesce(F.try_divide(F.col("amount").cast("double"), reached), F.lit(0.0)).alias("rate"))
    pattern = rate.select("age", F.sum("rate").over(every.orderBy("age")).alias("so_far"), F.sum("rate").over(every).alias("whole"))

    expected = cases.join(pattern, "age").select(
        "category_id",
        (F.col("cases") * F.col("so_far")).alias("expected"),
        (F.col("cases") * (F.col("whole") - F.col("so_far"))).alias("left"),
        "whole",
        F.lit(0.0).alias("actual"),
        F.lit(0).cast("long").alias("events"),
    )
    actual = events.select(
        "category_id",
        F.lit(0.0).alias("expected"),
        F.lit(0.0).alias("left"),
        F.lit(None).cast("double").alias("whole"),
        F.col("amount").cast("double").alias("actual"),
        "events",
    )
    sums = expected.unionByName(actual).groupBy("category_id").agg(
        F.sum("expected").alias("expected"),
        F.sum("left").alias("left"),
        F.max("whole").alias("whole"),
        F.sum("actual").alias("actual"),
        F.sum("events").alias("events"),
    )
    prior = PRIOR_EVENTS * F.coalesce(F.try_divide(F.sum("actual").over(every), F.sum("events").over(every)), F.lit(0.0))
    own = F.coalesce(F.try_divide(F.col("actual") + prior, F.col("expected") + prior), F.lit(1.0))
    return sums.select("category_id", (F.col("left") * own).alias("to_come"), (F.max("whole").over(every) * own).alias("per_case"))


def claims_to_come(silver: Silver, claim_settlements: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per category, the claims and costs expected after ``as_of`` beside those that did come.

    Sales count once, in their latest version, if dated up to ``as_of`` (by
    default the last day of sale). The forecast uses only sales and claims dated
    and settlements landed by then. It knows no claims later after a sale than
    any seen so far, so ``as_of`` should lie a warranty period or more after the
    first sales.
    """
    spark = silver.sales.sparkSession
    ensure_checkpoint_dir(spark, shared_dir(spark))
    products = product_lookup(build_dim_product(silver.products), build_dim_category(silver.category).withColumn("category_key", F.col("category_id")))
    products = products.select("product_id", F.col("category_key").alias("category_id"))
    sales = latest_sales(silver.sales).where("sale_date is not null").select("sale_id", "sale_date", "product_id")
    if as_of is None:
        as_of = sales.agg(F.max("sale_date")).first()[0]
    today = F.lit(as_of).cast("date")
    sales = lookup(sales.where(F.col("sale_date") <= today), products, "product_id", ["category_id"])

    of_claim = F.max(F.struct("Loaded_At", F.col("Cost").alias("cost"), F.col("Product_Returned").alias("returned")))
    in_time = F.to_date("Loaded_At") <= today
    known = F.max(F.when(in_time, F.struct("Loaded_At", F.col("Cost").alias("cost"), F.col("Product_Returned").alias("returned"))))
    settled = claim_settlements.groupBy(F.col("Claim_ID").alias("claim_id")).agg(
        of_claim.getField("cost").alias("cost"),
        known.getField("cost").alias("known_cost"),
        F.to_date(F.min("Loaded_At")).alias("settled_on"),
    )
    claims = silver.warranty.groupBy("claim_id").agg(F.min("sale_id").alias("sale_id"), F.min("claim_date").alias("claim_date"))
    claims = claims.where("claim_date is not null").join(settled, "claim_id", "left").join(sales, "sale_id")

    def age(since: str, until) -> Column:
        return F.greatest(F.datediff(until, since), F.lit(0))

    # From here on there is one row per category and day.
    sold = sales.groupBy("category_id", age("sale_date", today).alias("age")).agg(F.count(F.lit(1)).alias("cases")).checkpoint()
    past = F.col("claim_date") <= today
    grouped = claims.groupBy(
        "category_id",
        past.alias("past"),
        F.when(past, age("sale_date", F.col("claim_date"))).alias("age"),
        F.when(past, age("claim_date", today)).alias("claim_age"),
        F.when(past & F.col("known_cost").isNotNull(), age("claim_date", F.col("settled_on"))).alias("settled_age"),
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("cost").cast("long")).alias("cost"),
        F.sum(F.col("known_cost").cast("long")).alias("known_cost"),
    ).checkpoint()
    came = grouped.where("past")
    new_claims = run_off(sold, came.groupBy("category_id", "age").agg(F.sum("claims").alias("events"), F.sum("claims").alias("amount")))
    costs = run_off(
        came.groupBy("category_id", F.col("claim_age").alias("age")).agg(F.sum("claims").alias("cases")),
        came.where("settled_age is not null")
        .groupBy("category_id", F.col("settled_age").alias("age"))
        .agg(F.sum("claims").alias("events"), F.sum("known_cost").alias("amount")),
    )
    usual = came.agg(F.sum("known_cost") / F.sum("claims")).first()[0] or 0.0  # for categories without a claim so far

    counted = sold.groupBy("category_id").agg(F.sum("cases").alias("sales"))
    seen = grouped.groupBy("category_id").agg(
        F.sum(F.when(F.col("past"), F.col("claims"))).alias("claims_to_date"),
        F.sum(F.when(~F.col("past"), F.col("claims"))).alias("later_claims"),
        F.sum(F.when(~F.col("past"), F.col("cost"))).alias("later_cost"),
    )
    report = counted
    for part in (seen, new_claims.drop("per_case"), costs.drop("to_come")):
        part = part.withColumnRenamed("category_id", "_id")
        report = report.join(part, F.col("category_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    expected = F.greatest(F.coalesce("to_come", F.lit(0.0)), F.lit(0.0))

    def whole(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    return report.select(
        "category_id",
        "sales",
        whole("claims_to_date"),
        expected.alias("expected_claims"),
        whole("later_claims"),
        (expected * F.greatest(F.coalesce("per_case", F.lit(float(usual))), F.lit(0.0))).alias("expected_cost"),
        whole("later_cost"),
    )


def warranty_reserve(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    settlements = spark.read.parquet(f"{raw_dir.rstrip('/')}/claim_settlements.parquet")
    return claims_to_come(Silver.from_raw(spark, raw_dir), settlements, as_of)


# -- Reference SQL (DuckDB) ---------------------------------------------------------------------------

# What did happen; the forecasts beside it have no SQL.
CLAIMS_THAT_CAME_SQL = with_star(
    """SELECT s.category_id, count(DISTINCT s.sale_id) AS sales, count(c.claim_id) FILTER (WHERE c.claim_date <= s.as_of) AS claims_to_date,
       count(c.claim_id) FILTER (WHERE c.claim_date > s.as_of) AS later_claims,
       CAST(coalesce(sum(t.cost) FILTER (WHERE c.claim_date > s.as_of), 0) AS BIGINT) AS later_cost
FROM (SELECT l.sale_id, k.category_id, (SELECT max(sale_date) FROM latest) AS as_of
      FROM latest l LEFT JOIN dim_product p ON l.product_id = p.product_id LEFT JOIN dim_category k ON p.category_id = k.category_id
      WHERE l.sale_date IS NOT NULL) s
LEFT JOIN (SELECT claim_id, min(sale_id) AS sale_id, min(claim_date) AS claim_date FROM silver_warranty
           GROUP BY claim_id HAVING min(claim_date) IS NOT NULL) c ON c.sale_id = s.sale_id
LEFT JOIN (SELECT Claim_ID AS claim_id, Cost AS cost FROM claim_settlements
           QUALIFY row_number() OVER (PARTITION BY Claim_ID ORDER BY Loaded_At DESC NULLS LAST, Cost DESC NULLS LAST) = 1) t
ON t.claim_id = c.claim_id
GROUP BY 1""",
    LATEST_SALES_CTE,
)
