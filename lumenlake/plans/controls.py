"""Controls on sales, claims and deliveries: where figures are not what they seem.

- ``revenue_restatement``: how far re-sent and corrected sales distort revenue.
- ``warranty_cost_by_category``: what claims cost, and their share of revenue.
- ``store_claim_rate_outliers``: stores with far more claims than their country's others.
- ``landing_volume_watch``: days on which a table received unusually few or many rows.

Latest versions are found by aggregation, so that a sale or claim that is sent
very often is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.plans import kpi
from lumenlake.plans.retail import Silver, Star, with_star
from lumenlake.sources.raw import RawTables

DEFAULT_MIN_DEVIATION = 3.0
DEFAULT_FACTOR = 2.0
# Earlier days that a landing day is compared with: the same weekday of the last four weeks.
COMPARED_DAYS = (7, 14, 21, 28)


def latest_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id: its latest version, and of several the greatest by the other columns."""
    order = F.struct("loaded_at", "quantity", "sale_date", "store_id", "product_id")
    return sales.groupBy("sale_id").agg(F.max(order).alias("_latest")).select("sale_id", "_latest.*")


def restated_revenue(silver: Silver, star: Star) -> DataFrame:
    """Per month, revenue and rows as the fact reports them and with each sale counted once."""
    priced = latest_sales(silver.sales).join(star.side("dim_product", "product_id", "price"), "product_id", "left")
    restated = priced.groupBy(kpi.month_start("sale_date").alias("_month")).agg(
        F.sum(F.col("quantity").cast("long") * F.col("price").cast("long")).alias("restated_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    )
    reported = kpi.monthly_revenue(star)
    return reported.join(restated, F.col("month").eqNullSafe(F.col("_month")), "left").select(
        "month",
        F.col("revenue").alias("reported_revenue"),
        "restated_revenue",
        F.col("sale_rows").alias("reported_rows"),
        F.coalesce("_rows", F.lit(0)).cast("long").alias("restated_rows"),
    )


def claim_costs(silver: Silver, star: Star, claim_settlements: DataFrame) -> DataFrame:
    """Claims, settlements, returns and cost per product category, and the cost's share of its revenue."""
    settlement = F.max(F.struct("Loaded_At", F.col("Cost").alias("cost"), F.col("Product_Returned").alias("returned")))
    settled = claim_settlements.groupBy(F.col("Claim_ID").alias("claim_id")).agg(settlement.alias("settlement"))
    claims = silver.warranty.groupBy("claim_id").agg(F.min("sale_id").alias("sale_id"))
    categories = star.side("dim_category", "category_id", "category_name")
    products = star.side("dim_product", "product_id", "category_id").join(categories, "category_id")
    costs = (
        claims.join(settled, "claim_id", "left")
        .join(latest_sales(silver.sales).select("sale_id", "product_id"), "sale_id", "left")
        .join(products, "product_id", "left")
        .groupBy("category_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count("settlement").alias("settled_claims"),
            F.count_if("settlement.returned").alias("returned_claims"),
            F.sum(F.col("settlement.cost").cast("long")).alias("cost"),
        )
    )
    revenue = kpi.sales_by_category(star).select(F.col("category_id").alias("_id"), "revenue")
    share = F.try_divide(F.col("cost").cast("double"), F.col("revenue"))
    return costs.join(revenue, F.col("category_id").eqNullSafe(F.col("_id")), "left").select(
        *costs.columns, share.alias("cost_share")
    )


def claim_rate_outliers(star: Star, min_deviation: float = DEFAULT_MIN_DEVIATION) -> DataFrame:
    """Stores whose claim rate is more than ``min_deviation`` standard errors above their country's."""
    stores = star.side("dim_store", "store_key", "store_id", "store_name", "country").where("country is not null")
    country = Window.partitionBy("country")
    rated = (
        kpi.sales_by_store_key(star)
        .join(stores, "store_key")
        .withColumn("claim_rate", F.col("claimed_rows").cast("double") / F.col("sale_rows"))
        .withColumn("country_rate", F.sum("claimed_rows").over(country).cast("double") / F.sum("sale_rows").over(country))
    )
    error = F.sqrt(F.col("country_rate") * (1 - F.col("country_rate")) / F.col("sale_rows"))
    deviation = F.try_divide(F.col("claim_rate") - F.col("country_rate"), error)
    return rated.withColumn("deviation", deviation).where(F.col("deviation") > min_deviation).select(
        "store_id", "store_name", "country", "sale_rows", "claimed_rows", "claim_rate", "country_rate", "deviation"
    )


def landing_volumes(tables: dict[str, DataFrame], factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Rows that each table received per day, and whether that is usual for the weekday.

    Every day from a table's first to its last arrival has a row. After the
    counting there is one row per table and day, so the window stays small.
    """
    landed = None
    for name, table in tables.items():
        days = table.groupBy(F.to_date("Loaded_At").alias("landed_on")).agg(F.count(F.lit(1)).alias("_rows"))
        days = days.where("landed_on is not null").select(F.lit(name).alias("table_name"), "landed_on", "_rows")
        landed = days if landed is None else landed.unionByName(days)
    span = F.sequence(F.min("landed_on"), F.max("landed_on"))
    every_day = landed.groupBy("table_name").agg(span.alias("_days")).select("table_name", F.explode("_days").alias("landed_on"))
    rows = every_day.join(landed, ["table_name", "landed_on"], "left").select(
        "table_name", "landed_on", F.coalesce("_rows", F.lit(0)).cast("long").alias("rows")
    )
    by_day = Window.partitionBy("table_name").orderBy("landed_on")
    earlier = [F.lag("rows", days).over(by_day) for days in COMPARED_DAYS]
    usual = sum(earlier[1:], earlier[0]).cast("double") / len(earlier)
    status = (
        F.when(F.col("usual_rows").isNull(), "unknown")
        .when((F.col("rows") == 0) & (F.col("usual_rows") > 0), "missing")
        .when(F.col("rows") < F.col("usual_rows") / factor, "low")
        .when(F.col("rows") > F.col("usual_rows") * factor, "high")
        .otherwise("normal")
    )
    return rows.withColumn("usual_rows", usual).withColumn("status", status)


# -- Queries over raw tables ---------------------------------------------------------------


def revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver = Silver.from_raw(spark, raw_dir)
    return restated_revenue(silver, Star.from_silver(silver))


def warranty_cost_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver = Silver.from_raw(spark, raw_dir)
    settlements = spark.read.parquet(f"{raw_dir.rstrip('/')}/claim_settlements.parquet")
    return claim_costs(silver, Star.from_silver(silver), settlements)


def store_claim_rate_outliers(
    spark: SparkSession, raw_dir: str, min_deviation: float = DEFAULT_MIN_DEVIATION
) -> DataFrame:
    return claim_rate_outliers(Star.from_raw(spark, raw_dir), min_deviation)


def landing_volume_watch(spark: SparkSession, raw_dir: str, factor: float = DEFAULT_FACTOR) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return landing_volumes({"sales": raw.sale_records(), "warranty": raw.warranty_claims()}, factor)


# -- Reference SQL (DuckDB) -----------------------------------------------------------------

LATEST_SALES_CTE = """latest AS (
    SELECT * FROM silver_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
        quantity DESC NULLS LAST, sale_date DESC NULLS LAST, store_id DESC NULLS LAST, product_id DESC NULLS LAST) = 1)"""

REVENUE_RESTATEMENT_SQL = with_star(
    """SELECT f.month, f.revenue AS reported_revenue, r.revenue AS restated_revenue, f.n AS reported_rows,
       coalesce(r.n, 0) AS restated_rows
FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS n
      FROM fact_sales GROUP BY 1) f
LEFT JOIN (SELECT CAST(date_trunc('month', l.sale_date) AS DATE) AS month,
                  CAST(sum(CAST(l.quantity AS BIGINT) * p.price) AS BIGINT) AS revenue, count(*) AS n
           FROM latest l LEFT JOIN dim_product p ON l.product_id = p.product_id GROUP BY 1) r
ON f.month IS NOT DISTINCT FROM r.month""",
    LATEST_SALES_CTE,
)

WARRANTY_COST_BY_CATEGORY_SQL = with_star(
    """SELECT c.*, CASE WHEN r.revenue <> 0 THEN CAST(c.cost AS DOUBLE) / r.revenue END AS cost_share
FROM (SELECT k.category_id, k.category_name, count(*) AS claims, count(s.claim_id) AS settled_claims,
             count(*) FILTER (WHERE s.returned) AS returned_claims, CAST(sum(s.cost) AS BIGINT) AS cost
      FROM (SELECT claim_id, min(sale_id) AS sale_id FROM silver_warranty GROUP BY claim_id) w
      LEFT JOIN settled s ON w.claim_id = s.claim_id
      LEFT JOIN latest l ON w.sale_id = l.sale_id
      LEFT JOIN dim_product p ON l.product_id = p.product_id
      LEFT JOIN dim_category k ON p.category_id = k.category_id
      GROUP BY 1, 2) c
LEFT JOIN (SELECT k.category_id, sum(revenue) AS revenue
           FROM fact_sales f LEFT JOIN dim_category k ON f.category_key = k.category_key GROUP BY 1) r
ON c.category_id IS NOT DISTINCT FROM r.category_id""",
    LATEST_SALES_CTE
    + """, settled AS (
    SELECT Claim_ID AS claim_id, Cost AS cost, Product_Returned AS returned FROM claim_settlements
    QUALIFY row_number() OVER (PARTITION BY Claim_ID ORDER BY Loaded_At DESC NULLS LAST, Cost DESC NULLS LAST,
        Product_Returned DESC NULLS LAST) = 1)""",
)

STORE_CLAIM_RATE_OUTLIERS_SQL = with_star(
    """SELECT *, (claim_rate - country_rate) / sqrt(country_rate * (1 - country_rate) / sale_rows) AS deviation
FROM (SELECT s.store_id, s.store_name, s.country, count(*) AS sale_rows, CAST(sum(has_claim) AS BIGINT) AS claimed_rows,
             sum(has_claim) / count(*) AS claim_rate,
             sum(sum(has_claim)) OVER (PARTITION BY s.country) / sum(count(*)) OVER (PARTITION BY s.country) AS country_rate
      FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key WHERE s.country IS NOT NULL GROUP BY 1, 2, 3)
WHERE country_rate > 0 AND country_rate < 1
  AND (claim_rate - country_rate) / sqrt(country_rate * (1 - country_rate) / sale_rows) > 3"""
)

LANDING_VOLUME_WATCH_SQL = """
WITH landed AS (
    SELECT 'sales' AS table_name, CAST(Loaded_At AS DATE) AS day FROM sale_records WHERE Loaded_At IS NOT NULL
    UNION ALL SELECT 'warranty', CAST(Loaded_At AS DATE) FROM warranty_claims WHERE Loaded_At IS NOT NULL),
days AS (
    SELECT table_name, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM landed GROUP BY table_name),
counted AS (
    SELECT d.table_name, d.day, count(l.day) AS n
    FROM days d LEFT JOIN landed l ON d.table_name = l.table_name AND d.day = l.day GROUP BY 1, 2),
compared AS (
    SELECT c.table_name, c.day, c.n, CASE WHEN count(e.day) = 4 THEN avg(e.n) END AS usual
    FROM counted c LEFT JOIN counted e ON c.table_name = e.table_name AND c.day - e.day IN (7, 14, 21, 28)
    GROUP BY 1, 2, 3)
SELECT table_name, day AS landed_on, n AS rows, usual AS usual_rows,
       CASE WHEN usual IS NULL THEN 'unknown' WHEN n = 0 AND usual > 0 THEN 'missing' WHEN n < usual / 2 THEN 'low'
            WHEN n > usual * 2 THEN 'high' ELSE 'normal' END AS status
FROM compared
"""
