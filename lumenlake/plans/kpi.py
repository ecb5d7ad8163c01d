"""Analytics on the Gold star.

Every KPI aggregates the fact by surrogate key first (a hash aggregation with
a map-side partial step, so a hot store or product never funnels its rows
into one task) and only then joins the small aggregated result to the
dimensions. Unmatched facts form a NULL group, so the per-country and
per-category figures add up to the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.functions.dates import month_start
from lumenlake.plans.retail import Star, with_star

DEFAULT_TOP_PRODUCTS = 10
DEFAULT_TOP_STORES = 3


def measures() -> list[Column]:
    """Revenue (NULL when no priced row), units, sale rows and claimed rows."""
    return [
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(F.col("has_claim") == 1).alias("claimed_rows"),
    ]


def _remeasure() -> list[Column]:
    """Re-aggregate partial measures after a join to a dimension attribute."""
    return [
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("claimed_rows").alias("claimed_rows"),
    ]


def total_revenue(star: Star) -> DataFrame:
    """Exactly one row: revenue, units, sale rows and claimed rows over the whole fact."""
    return star.fact_sales.agg(*measures())


def sales_by_store_key(star: Star) -> DataFrame:
    return star.fact_sales.groupBy("store_key").agg(*measures())


def sales_by_country(star: Star) -> DataFrame:
    stores = star.side("dim_store", "store_key", "country")
    per_store = sales_by_store_key(star).join(stores, "store_key", "left")
    return per_store.groupBy("country").agg(*_remeasure())


def sales_by_category(star: Star) -> DataFrame:
    categories = star.side("dim_category", "category_key", "category_id", "category_name")
    per_key = star.fact_sales.groupBy("category_key").agg(*measures())
    return (
        per_key.join(categories, "category_key", "left")
        .groupBy("category_id", "category_name")
        .agg(*_remeasure())
    )


def country_category(star: Star) -> DataFrame:
    """Measures for every (store country, category) pair that occurs among fact rows."""
    stores = star.side("dim_store", "store_key", "country")
    categories = star.side("dim_category", "category_key", "category_id", "category_name")
    per_keys = star.fact_sales.groupBy("store_key", "category_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(F.col("has_claim") == 1).alias("claimed_rows"),
    )
    return (
        per_keys.join(stores, "store_key", "left")
        .join(categories, "category_key", "left")
        .groupBy("country", "category_id", "category_name")
        .agg(*_remeasure())
    )


def sales_by_store(star: Star) -> DataFrame:
    stores = star.side("dim_store")
    return (
        sales_by_store_key(star)
        .join(stores, "store_key", "left")
        .select("store_id", "store_name", "city", "country", "revenue", "units", "sale_rows", "claimed_rows")
    )


def monthly_revenue(star: Star) -> DataFrame:
    return star.fact_sales.groupBy(month_start("sale_date").alias("month")).agg(*measures())


def monthly_category_growth(star: Star) -> DataFrame:
    """Monthly revenue per category beside the previous calendar month's revenue."""
    categories = star.side("dim_category", "category_key", "category_id")
    monthly = (
        star.fact_sales.where(F.col("sale_date").isNotNull())
        .groupBy("category_key", month_start("sale_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(categories, "category_key", "left")
        .groupBy("category_id", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    by_month = Window.partitionBy("category_id").orderBy("month")
    previous_month = F.lag("month").over(by_month)
    previous_revenue = F.lag("revenue").over(by_month)
    prev = F.when(previous_month == F.add_months(F.col("month"), -1), previous_revenue)
    return (
        monthly.withColumn("prev_revenue", prev)
        .withColumn(
            "growth",
            F.when(
                F.col("prev_revenue") != 0,
                (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue"),
            ),
        )
        .select("category_id", "month", "revenue", "prev_revenue", "growth")
    )


def _claim_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("claim_rate", F.col("claimed_rows").cast("double") / F.col("sale_rows"))


def claim_rate_by_category(star: Star) -> DataFrame:
    return _claim_rate(
        sales_by_category(star).select("category_id", "category_name", "sale_rows", "claimed_rows")
    )


def claim_rate_by_product(star: Star) -> DataFrame:
    products = star.side("dim_product", "product_key", "product_id", "product_name")
    per_product = star.fact_sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.count_if(F.col("has_claim") == 1).alias("claimed_rows")
    )
    return _claim_rate(
        per_product.join(products, "product_key", "left").select(
            "product_id", "product_name", "sale_rows", "claimed_rows"
        )
    )


def top_products(star: Star, k: int = DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """The k products with the highest revenue, by product id because names repeat.

    The global ranking is limited per partition before the single-partition
    exchange, so only k rows per partition move.
    """
    products = star.side("dim_product", "product_key", "product_id", "product_name")
    per_product = (
        star.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("revenue").alias("revenue"), F.sum(F.col("quantity").cast("long")).alias("units"))
        .join(products, "product_key", "inner")
    )
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rank", "product_id", "product_name", "revenue", "units")
    )


def top_stores_per_country(star: Star, k: int = DEFAULT_TOP_STORES) -> DataFrame:
    stores = star.side("dim_store", "store_key", "store_id", "store_name", "country")
    per_store = (
        star.fact_sales.where(F.col("store_key").isNotNull())
        .groupBy("store_key")
        .agg(F.sum("revenue").alias("revenue"))
        .join(stores, "store_key", "inner")
    )
    order = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), F.col("store_id").asc())
    return (
        per_store.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("country", "rank", "store_id", "store_name", "revenue")
    )


def store_revenue_yoy(star: Star) -> DataFrame:
    """Revenue per store and calendar year beside the store's previous year, with growth."""
    stores = star.side("dim_store", "store_key", "store_id")
    yearly = (
        star.fact_sales.where(F.col("store_key").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_key", F.year("sale_date").alias("year"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(stores, "store_key", "inner")
    )
    by_year = Window.partitionBy("store_id").orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("revenue").over(by_year))
    return (
        yearly.withColumn("prev_revenue", prev)
        .withColumn(
            "growth",
            F.when(
                F.col("prev_revenue") != 0,
                (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue"),
            ),
        )
        .select("store_id", "year", "revenue", "prev_revenue", "growth")
    )


def weekday_revenue_by_country(star: Star) -> DataFrame:
    """Revenue, units and sale rows per store country and ISO day of week (1 = Monday)."""
    stores = star.side("dim_store", "store_key", "country")
    weekday = ((F.dayofweek("sale_date") + 5) % 7 + 1).alias("weekday")
    per_store_day = (
        star.fact_sales.where(F.col("sale_date").isNotNull())
        .groupBy("store_key", weekday)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
    )
    return (
        per_store_day.join(stores, "store_key", "left")
        .groupBy("country", "weekday")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("sale_rows").alias("sale_rows"))
    )


def category_mix_by_country(star: Star) -> DataFrame:
    """Each category's revenue and its share of the store country's revenue.

    Built on the country-by-category aggregate, so the window that totals a
    country only ever holds that country's categories, never fact rows.
    """
    per_pair = country_category(star).select("country", "category_id", "category_name", "revenue")
    country_total = F.sum("revenue").over(Window.partitionBy("country"))
    return per_pair.withColumn(
        "revenue_share",
        F.when(country_total != 0, F.col("revenue").cast("double") / country_total),
    )


# Default ad hoc question for the Gold views: revenue per store country and year.
DEFAULT_GOLD_SQL = """
SELECT s.country, year(f.sale_date) AS sale_year,
       sum(f.revenue) AS revenue, count(*) AS sale_rows
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key
GROUP BY s.country, year(f.sale_date)
"""


def run_gold_sql(spark: SparkSession, star: Star, sql: str = DEFAULT_GOLD_SQL) -> DataFrame:
    """Answer SQL over the four Gold tables registered as views under their names."""
    star.register_views()
    return spark.sql(sql)


# -- Queries over raw tables --------------------------------------------------


def kpi_total_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return total_revenue(Star.from_raw(spark, raw_dir))


def kpi_sales_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_country(Star.from_raw(spark, raw_dir))


def kpi_sales_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_category(Star.from_raw(spark, raw_dir))


def kpi_country_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return country_category(Star.from_raw(spark, raw_dir))


def kpi_sales_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_store(Star.from_raw(spark, raw_dir))


def kpi_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_revenue(Star.from_raw(spark, raw_dir))


def kpi_monthly_category_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_category_growth(Star.from_raw(spark, raw_dir))


def kpi_claim_rate_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claim_rate_by_category(Star.from_raw(spark, raw_dir))


def kpi_claim_rate_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claim_rate_by_product(Star.from_raw(spark, raw_dir))


def kpi_top_products(spark: SparkSession, raw_dir: str, k: int = DEFAULT_TOP_PRODUCTS) -> DataFrame:
    return top_products(Star.from_raw(spark, raw_dir), k)


def kpi_top_stores_per_country(spark: SparkSession, raw_dir: str, k: int = DEFAULT_TOP_STORES) -> DataFrame:
    return top_stores_per_country(Star.from_raw(spark, raw_dir), k)


def kpi_store_revenue_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return store_revenue_yoy(Star.from_raw(spark, raw_dir))


def kpi_weekday_revenue_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return weekday_revenue_by_country(Star.from_raw(spark, raw_dir))


def kpi_category_mix_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_mix_by_country(Star.from_raw(spark, raw_dir))


def gold_sql(spark: SparkSession, raw_dir: str, sql: str = DEFAULT_GOLD_SQL) -> DataFrame:
    return run_gold_sql(spark, Star.from_raw(spark, raw_dir), sql)


# -- Reference SQL (DuckDB) -----------------------------------------------------

_MEASURES_SQL = """CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS sale_rows, count(*) FILTER (WHERE has_claim = 1) AS claimed_rows"""

KPI_TOTAL_REVENUE_SQL = with_star(f"SELECT {_MEASURES_SQL} FROM fact_sales")

KPI_SALES_BY_COUNTRY_SQL = with_star(
    f"""SELECT s.country, {_MEASURES_SQL}
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key GROUP BY s.country"""
)

KPI_SALES_BY_CATEGORY_SQL = with_star(
    f"""SELECT c.category_id, c.category_name, {_MEASURES_SQL}
FROM fact_sales f LEFT JOIN dim_category c ON f.category_key = c.category_key
GROUP BY c.category_id, c.category_name"""
)

KPI_COUNTRY_CATEGORY_SQL = with_star(
    f"""SELECT s.country, c.category_id, c.category_name, {_MEASURES_SQL}
FROM fact_sales f
LEFT JOIN dim_store s ON f.store_key = s.store_key
LEFT JOIN dim_category c ON f.category_key = c.category_key
GROUP BY s.country, c.category_id, c.category_name"""
)

KPI_SALES_BY_STORE_SQL = with_star(
    f"""SELECT s.store_id, s.store_name, s.city, s.country, {_MEASURES_SQL}
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key
GROUP BY f.store_key, s.store_id, s.store_name, s.city, s.country"""
)

KPI_MONTHLY_REVENUE_SQL = with_star(
    f"""SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {_MEASURES_SQL}
FROM fact_sales GROUP BY 1"""
)

KPI_MONTHLY_CATEGORY_GROWTH_SQL = with_star(
    """SELECT m.category_id, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / p.revenue END AS growth
FROM monthly m LEFT JOIN monthly p
  ON m.category_id IS NOT DISTINCT FROM p.category_id
 AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)""",
    ctes="""monthly AS (
    SELECT c.category_id, CAST(date_trunc('month', f.sale_date) AS DATE) AS month,
           CAST(sum(f.revenue) AS BIGINT) AS revenue
    FROM fact_sales f LEFT JOIN dim_category c ON f.category_key = c.category_key
    WHERE f.sale_date IS NOT NULL GROUP BY 1, 2
)""",
)

KPI_CLAIM_RATE_BY_CATEGORY_SQL = with_star(
    """SELECT c.category_id, c.category_name, count(*) AS sale_rows,
       count(*) FILTER (WHERE has_claim = 1) AS claimed_rows,
       CAST(count(*) FILTER (WHERE has_claim = 1) AS DOUBLE) / count(*) AS claim_rate
FROM fact_sales f LEFT JOIN dim_category c ON f.category_key = c.category_key
GROUP BY c.category_id, c.category_name"""
)

KPI_CLAIM_RATE_BY_PRODUCT_SQL = with_star(
    """SELECT p.product_id, p.product_name, count(*) AS sale_rows,
       count(*) FILTER (WHERE has_claim = 1) AS claimed_rows,
       CAST(count(*) FILTER (WHERE has_claim = 1) AS DOUBLE) / count(*) AS claim_rate
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY f.product_key, p.product_id, p.product_name"""
)

KPI_TOP_PRODUCTS_SQL = with_star(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank,
       product_id, product_name, revenue, units
FROM per_product QUALIFY rank <= {DEFAULT_TOP_PRODUCTS}""",
    ctes="""per_product AS (
    SELECT p.product_id, p.product_name, CAST(sum(f.revenue) AS BIGINT) AS revenue,
           CAST(sum(f.quantity) AS BIGINT) AS units
    FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY p.product_id, p.product_name
)""",
)

KPI_TOP_STORES_PER_COUNTRY_SQL = with_star(
    f"""SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, store_id ASC) AS INTEGER) AS rank,
       store_id, store_name, revenue
FROM per_store QUALIFY rank <= {DEFAULT_TOP_STORES}""",
    ctes="""per_store AS (
    SELECT s.country, s.store_id, s.store_name, CAST(sum(f.revenue) AS BIGINT) AS revenue
    FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key
    GROUP BY s.store_id, s.store_name, s.country
)""",
)

KPI_STORE_REVENUE_YOY_SQL = with_star(
    """SELECT y.store_id, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue - p.revenue AS DOUBLE) / p.revenue END AS growth
FROM yearly y LEFT JOIN yearly p ON y.store_id = p.store_id AND p.year = y.year - 1""",
    ctes="""yearly AS (
    SELECT s.store_id, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(sum(f.revenue) AS BIGINT) AS revenue
    FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key
    WHERE f.sale_date IS NOT NULL GROUP BY 1, 2
)""",
)

KPI_WEEKDAY_REVENUE_BY_COUNTRY_SQL = with_star(
    """SELECT s.country, CAST(isodow(f.sale_date) AS INTEGER) AS weekday, CAST(sum(f.revenue) AS BIGINT) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units, count(*) AS sale_rows
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key
WHERE f.sale_date IS NOT NULL GROUP BY 1, 2"""
)

KPI_CATEGORY_MIX_BY_COUNTRY_SQL = with_star(
    """SELECT country, category_id, category_name, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY country) END AS revenue_share
FROM pairs""",
    ctes="""pairs AS (
    SELECT s.country, c.category_id, c.category_name, CAST(sum(f.revenue) AS BIGINT) AS revenue
    FROM fact_sales f
    LEFT JOIN dim_store s ON f.store_key = s.store_key
    LEFT JOIN dim_category c ON f.category_key = c.category_key
    GROUP BY s.country, c.category_id, c.category_name
)""",
)
