"""Audits of the landing data and of what cleaning does to it.

These jobs make cleaning and modelling traceable: which raw rows were dropped
and why, which rows repeat or conflict, which dates failed to parse, which
claims point at no sale, which rows landed late. All are grouped or joined
plans; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.functions.dates import coerce_to_date, days_between, parse_day_first, parse_iso, wall_clock
from lumenlake.functions.text import joined_row_text
from lumenlake.operators.columns import lowercase_columns, rename_columns
from lumenlake.operators.dedupe import conflicting_versions, repeated_rows
from lumenlake.operators.joins import bounded_broadcast, unmatched, with_match
from lumenlake.plans import retail
from lumenlake.plans.retail import (
    PRODUCT_COLUMNS,
    STORE_COLUMNS,
    SQL_CLAIM_DATE,
    SQL_SALE_DATE,
    clean_category,
    clean_products,
    clean_stores,
    sales_kept,
    with_silver,
)
from lumenlake.sources.raw import RawTables

DEFAULT_MAX_LATE_DAYS = 7

# -- Rejected rows --------------------------------------------------------------------


def _arrival(df: DataFrame) -> Column:
    """When each row landed; NULL if that was not delivered."""
    return F.col("loaded_at") if "loaded_at" in df.columns else F.lit(None).cast("timestamp_ntz").alias("loaded_at")


def rejected_sales(sale_records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw sale rows that Silver drops, with the first reason that applies and the ``keep`` columns."""
    reason = (
        F.when(F.col("sale_id").isNull(), "null_sale_id")
        .when(F.col("quantity").isNull(), "null_quantity")
        .otherwise("non_positive_quantity")
    )
    dropped = lowercase_columns(sale_records).where("sale_id is null or quantity is null or quantity <= 0")
    return dropped.select(
        F.lit("sales").alias("source"), reason.alias("reason"), F.col("sale_id").alias("row_id"), _arrival(dropped), *keep
    )


def rejected_claims(warranty_claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw claim rows that Silver drops, with the first reason that applies and the ``keep`` columns."""
    reason = F.when(F.col("claim_id").isNull(), "null_claim_id").otherwise("null_sale_id")
    dropped = lowercase_columns(warranty_claims).where("claim_id is null or sale_id is null")
    return dropped.select(
        F.lit("warranty").alias("source"), reason.alias("reason"), F.col("claim_id").alias("row_id"), _arrival(dropped), *keep
    )


def rejected_rows(sale_records: DataFrame, warranty_claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return rejected_sales(sale_records, keep).unionByName(rejected_claims(warranty_claims, keep))


def silver_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return rejected_rows(raw.sale_records(), raw.warranty_claims())


# -- Repeats and conflicts ----------------------------------------------------------


def duplicate_sale_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sale rows that arrive more than once with identical content."""
    return repeated_rows(lowercase_columns(RawTables(spark, raw_dir).sale_records()))


def conflicting_sale_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale ids that arrive with differing content, one row per version."""
    return conflicting_versions(lowercase_columns(RawTables(spark, raw_dir).sale_records()), "sale_id")


def _dimension_conflicts(table: str, raw: DataFrame, key: str, cleaned: DataFrame, to_silver) -> DataFrame:
    """Versions of each id with two or more distinct raw contents, marking the one Silver keeps."""
    versions = conflicting_versions(raw, key, "copies", "_versions")
    others = [c for c in raw.columns if c != key]
    as_silver = to_silver(versions)
    silver_cols = cleaned.columns
    kept = bounded_broadcast(cleaned.select(*[F.col(c).alias(f"_kept_{c}") for c in silver_cols]))
    silver_key = silver_cols[0]
    joined = as_silver.join(kept, as_silver[silver_key] == kept[f"_kept_{silver_key}"], "left")
    same = F.lit(True)
    for c in silver_cols:
        same = same & joined[c].eqNullSafe(joined[f"_kept_{c}"])
    return joined.select(
        F.lit(table).alias("table_name"),
        F.col(silver_key).alias("natural_id"),
        joined_row_text([F.col(f"_raw_{c}") for c in others]).alias("row_text"),
        "copies",
        same.alias("kept"),
    )


def conflicting_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw category, product and store ids carrying several distinct rows."""
    raw = RawTables(spark, raw_dir)

    def keep_raw(df: DataFrame) -> DataFrame:
        return df.select("*", *[F.col(c).alias(f"_raw_{c}") for c in df.columns if c != "copies" and c != "_versions"])

    def category(df: DataFrame) -> DataFrame:
        return lowercase_columns(keep_raw(df))

    def products(df: DataFrame) -> DataFrame:
        out = rename_columns(keep_raw(df), PRODUCT_COLUMNS)
        return out.withColumn("launch_date", coerce_to_date(out, "launch_date"))

    def stores(df: DataFrame) -> DataFrame:
        return rename_columns(keep_raw(df), STORE_COLUMNS)

    frames = [
        _dimension_conflicts("category", raw.categories(), "category_id", clean_category(raw.categories()), category),
        _dimension_conflicts("products", raw.products(), "Product_ID", clean_products(raw.products()), products),
        _dimension_conflicts("stores", raw.stores(), "Store_ID", clean_stores(raw.stores()), stores),
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def product_name_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product names carried by more than one product id."""
    products = retail.silver_products(spark, raw_dir)
    return (
        products.groupBy("product_name")
        .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
        .withColumn("ids", F.size("product_ids").cast("long"))
        .where(F.col("ids") > 1)
        .select("product_name", "ids", "product_ids")
    )


def store_twins(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores sharing name, city and country under different ids; reported, never merged."""
    stores = retail.silver_stores(spark, raw_dir)
    return (
        stores.groupBy("store_name", "city", "country")
        .agg(F.array_sort(F.collect_set("store_id")).alias("store_ids"))
        .withColumn("ids", F.size("store_ids").cast("long"))
        .where(F.col("ids") > 1)
        .select("store_name", "city", "country", "ids", "store_ids")
    )


def products_unknown_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned products whose category id is NULL or not a cleaned category."""
    products = retail.silver_products(spark, raw_dir)
    categories = retail.silver_category(spark, raw_dir)
    return unmatched(products, categories, "category_id").select("product_id", "product_name", "category_id")


# -- Dates ----------------------------------------------------------------------------


def unparsed_sale_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale-date texts of kept rows that are not exact day-first dates, with their row counts."""
    kept = sales_kept(lowercase_columns(RawTables(spark, raw_dir).sale_records()))
    return (
        kept.where(F.col("sale_date").isNotNull() & parse_day_first("sale_date").isNull())
        .groupBy(F.col("sale_date").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_rows(sales: DataFrame, max_late_days: int = DEFAULT_MAX_LATE_DAYS) -> DataFrame:
    days_late = days_between(F.col("loaded_at"), F.col("sale_date"))
    return (
        sales.where(F.col("sale_date").isNotNull())
        .withColumn("days_late", days_late)
        .where(F.col("days_late") > max_late_days)
        .select("sale_id", "sale_date", "loaded_at", "days_late")
    )


def late_sales(spark: SparkSession, raw_dir: str, max_late_days: int = DEFAULT_MAX_LATE_DAYS) -> DataFrame:
    """Cleaned sale rows that landed more than ``max_late_days`` after their sale date."""
    return late_rows(retail.silver_sales(spark, raw_dir), max_late_days)


def freshness(
    sale_records: DataFrame,
    warranty_claims: DataFrame,
    as_of=None,
    max_late_days: int = DEFAULT_MAX_LATE_DAYS,
) -> DataFrame:
    """Per landed table: rows, newest arrival, lag to ``as_of`` in hours, late rows.

    ``as_of`` defaults to the newest arrival over both tables. An empty table
    has no newest arrival and no lag.
    """

    def summary(name: str, df: DataFrame, event_date) -> DataFrame:
        late = event_date.isNotNull() & (days_between(F.col("Loaded_At"), event_date) > max_late_days)
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("Loaded_At").alias("newest_loaded_at"),
            F.count_if(late).alias("late_rows"),
        ).select(F.lit(name).alias("table_name"), "*")

    both = summary("sales", sale_records, parse_day_first("Sale_Date")).unionByName(
        summary("warranty", warranty_claims, parse_iso("Claim_Date"))
    )
    # The default is taken from the two summary rows, not from another scan.
    if as_of is None:
        newest = F.max("newest_loaded_at").over(Window.partitionBy())
    else:
        newest = wall_clock(as_of)
    lag = F.expr("timestampdiff(MICROSECOND, newest_loaded_at, _as_of)") / F.lit(3_600_000_000.0)
    return (
        both.withColumn("_as_of", newest)
        .withColumn("lag_hours", lag.cast("double"))
        .select("table_name", "rows", "newest_loaded_at", "lag_hours", "late_rows")
    )


def table_freshness(spark: SparkSession, raw_dir: str, as_of=None, max_late_days: int = DEFAULT_MAX_LATE_DAYS) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return freshness(raw.sale_records(), raw.warranty_claims(), as_of, max_late_days)


# -- Claims ---------------------------------------------------------------------------


def claims_per_sale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims per sale id, with first and last claim date; unknown sales included."""
    return (
        retail.silver_warranty(spark, raw_dir)
        .groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.min("claim_date").alias("first_claim_date"),
            F.max("claim_date").alias("last_claim_date"),
        )
    )


def orphan_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned claims whose sale id matches no cleaned sale.

    Both sides grow with the data, so this is a shuffled anti join. There are far
    more sales than claims, so the sale ids are first reduced to those with a claim.
    """
    claims = retail.silver_warranty(spark, raw_dir)
    claimed = with_match(retail.silver_sales(spark, raw_dir).select("sale_id"), claims, "sale_id").distinct()
    return claims.join(claimed.hint("shuffle_hash"), "sale_id", "left_anti").select(
        "claim_id", "claim_date", "sale_id", "repair_status", "loaded_at"
    )


def claims_before_sale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every (claim, sale) pair with equal sale id where the claim is dated before the sale.

    The sales are joined as they are, by one shuffle on the sale id, so that
    Spark can split the partition of an id with very many rows.
    """
    claims = retail.silver_warranty(spark, raw_dir).where(F.col("claim_date").isNotNull())
    sales = retail.silver_sales(spark, raw_dir).where(F.col("sale_date").isNotNull()).select("sale_id", "sale_date")
    pairs = claims.join(sales, "sale_id").where(F.col("claim_date") < F.col("sale_date"))
    return pairs.select(
        "claim_id", "sale_id", "claim_date", "sale_date",
        F.datediff("sale_date", "claim_date").alias("days_early"),
    )


def claim_turnaround(claims: DataFrame, sales: DataFrame) -> DataFrame:
    """Days from sale to claim per repair status (exact text, NULL its own group).

    A sale id that arrived with several dates counts from its earliest one;
    claimed sales are reduced to that one row per id before the join, so
    repeated sale rows never multiply claims. Only claims with both dates count.
    """
    days = _claim_days(claims, sales)
    return days.groupBy("repair_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def _claim_days(claims: DataFrame, sales: DataFrame) -> DataFrame:
    """``(repair_status, days)`` per dated claim, counted from its sale's earliest date.

    Sales without a date go after the grouping: a filter before it would parse each date twice.
    """
    claims = claims.where(F.col("claim_date").isNotNull())
    claimed = with_match(sales.select("sale_id", "sale_date"), claims, "sale_id")
    first_sale = claimed.groupBy("sale_id").agg(F.min("sale_date").alias("sale_date")).where(F.col("sale_date").isNotNull())
    return claims.join(first_sale.hint("shuffle_hash"), "sale_id").select(
        "repair_status", F.datediff("claim_date", "sale_date").alias("days")
    )


# Rank error of the turnaround quantiles: at most claims / TURNAROUND_ACCURACY positions.
TURNAROUND_ACCURACY = 10_000


def claim_turnaround_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median and 90th percentile days from sale to claim per repair status.

    Quantiles come from mergeable sketches built map-side (rank error at most
    1/10,000 of a status's claims), so a status holding most claims is never
    sorted in one task; the claim count is exact.
    """
    days = _claim_days(retail.silver_warranty(spark, raw_dir), retail.silver_sales(spark, raw_dir))
    q = F.percentile_approx("days", [0.5, 0.9], TURNAROUND_ACCURACY)
    return days.groupBy("repair_status").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q")).select(
        "repair_status",
        "claims",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def claim_turnaround_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claim_turnaround(retail.silver_warranty(spark, raw_dir), retail.silver_sales(spark, raw_dir))


def late_share_by_store(sales: DataFrame, max_late_days: int = DEFAULT_MAX_LATE_DAYS) -> DataFrame:
    """Per store id: dated sale rows, rows landed more than ``max_late_days`` late, and their share."""
    dated = sales.where(F.col("sale_date").isNotNull())
    late = days_between(F.col("loaded_at"), F.col("sale_date")) > max_late_days
    return (
        dated.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("sale_rows"), F.count_if(late).alias("late_rows"))
        .withColumn("late_share", F.col("late_rows").cast("double") / F.col("sale_rows"))
    )


def late_arrival_by_store(spark: SparkSession, raw_dir: str, max_late_days: int = DEFAULT_MAX_LATE_DAYS) -> DataFrame:
    return late_share_by_store(retail.silver_sales(spark, raw_dir), max_late_days)


# -- Reference SQL (DuckDB) -------------------------------------------------------------

SILVER_REJECTS_SQL = """
SELECT 'sales' AS source,
       CASE WHEN Sale_ID IS NULL THEN 'null_sale_id' WHEN Quantity IS NULL THEN 'null_quantity'
            ELSE 'non_positive_quantity' END AS reason,
       Sale_ID AS row_id, Loaded_At AS loaded_at
FROM sale_records WHERE Sale_ID IS NULL OR Quantity IS NULL OR Quantity <= 0
UNION ALL
SELECT 'warranty', CASE WHEN Claim_ID IS NULL THEN 'null_claim_id' ELSE 'null_sale_id' END,
       Claim_ID, Loaded_At
FROM warranty_claims WHERE Claim_ID IS NULL OR Sale_ID IS NULL
"""

DUPLICATE_SALE_ROWS_SQL = """
SELECT Sale_ID AS sale_id, Sale_Date AS sale_date, Store_ID AS store_id, Product_ID AS product_id,
       Quantity AS quantity, Loaded_At AS loaded_at, count(*) AS copies
FROM sale_records GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_SALE_IDS_SQL = """
WITH contents AS (
    SELECT Sale_ID AS sale_id, Sale_Date AS sale_date, Store_ID AS store_id, Product_ID AS product_id,
           Quantity AS quantity, Loaded_At AS loaded_at, count(*) AS copies
    FROM sale_records WHERE Sale_ID IS NOT NULL GROUP BY ALL
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY sale_id) AS versions FROM contents) WHERE versions > 1
"""

UNPARSED_SALE_DATES_SQL = f"""
SELECT Sale_Date AS raw_text, count(*) AS rows FROM sale_records
WHERE Sale_ID IS NOT NULL AND Quantity > 0 AND Sale_Date IS NOT NULL AND ({SQL_SALE_DATE}) IS NULL
GROUP BY Sale_Date
"""

LATE_SALES_SQL = with_silver(
    f"""SELECT sale_id, sale_date, loaded_at, CAST(CAST(loaded_at AS DATE) - sale_date AS INTEGER) AS days_late
FROM silver_sales WHERE sale_date IS NOT NULL AND CAST(loaded_at AS DATE) - sale_date > {DEFAULT_MAX_LATE_DAYS}"""
)

TABLE_FRESHNESS_SQL = f"""
WITH t AS (
    SELECT 'sales' AS table_name, count(*) AS rows, max(Loaded_At) AS newest_loaded_at,
           count(*) FILTER (WHERE ({SQL_SALE_DATE}) IS NOT NULL
                            AND CAST(Loaded_At AS DATE) - ({SQL_SALE_DATE}) > {DEFAULT_MAX_LATE_DAYS}) AS late_rows
    FROM sale_records
    UNION ALL
    SELECT 'warranty', count(*), max(Loaded_At),
           count(*) FILTER (WHERE ({SQL_CLAIM_DATE}) IS NOT NULL
                            AND CAST(Loaded_At AS DATE) - ({SQL_CLAIM_DATE}) > {DEFAULT_MAX_LATE_DAYS})
    FROM warranty_claims
)
SELECT table_name, rows, newest_loaded_at,
       CAST(epoch_us((SELECT max(newest_loaded_at) FROM t)) - epoch_us(newest_loaded_at) AS DOUBLE) / 3600000000.0 AS lag_hours,
       late_rows
FROM t
"""

CLAIMS_PER_SALE_SQL = with_silver(
    """SELECT sale_id, count(*) AS claims, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM silver_warranty GROUP BY sale_id"""
)

ORPHAN_CLAIMS_SQL = with_silver(
    """SELECT * FROM silver_warranty w
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sale_id = w.sale_id)"""
)

CLAIMS_BEFORE_SALE_SQL = with_silver(
    """SELECT w.claim_id, w.sale_id, w.claim_date, s.sale_date, CAST(s.sale_date - w.claim_date AS INTEGER) AS days_early
FROM silver_warranty w JOIN silver_sales s ON w.sale_id = s.sale_id
WHERE w.claim_date IS NOT NULL AND s.sale_date IS NOT NULL AND w.claim_date < s.sale_date"""
)

PRODUCT_NAME_COLLISIONS_SQL = with_silver(
    """SELECT product_name, count(DISTINCT product_id) AS ids, list_sort(list(DISTINCT product_id)) AS product_ids
FROM silver_products GROUP BY product_name HAVING count(DISTINCT product_id) > 1"""
)

STORE_TWINS_SQL = with_silver(
    """SELECT store_name, city, country, count(DISTINCT store_id) AS ids, list_sort(list(DISTINCT store_id)) AS store_ids
FROM silver_stores GROUP BY store_name, city, country HAVING count(DISTINCT store_id) > 1"""
)

PRODUCTS_UNKNOWN_CATEGORY_SQL = with_silver(
    """SELECT product_id, product_name, category_id FROM silver_products p
WHERE p.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_category c WHERE c.category_id = p.category_id)"""
)

CONFLICTING_DIMENSION_KEYS_SQL = with_silver(
    """SELECT 'category' AS table_name, r.category_id AS natural_id, coalesce(r.category_name, '') AS row_text,
       count(*) AS copies,
       bool_or(r.category_name IS NOT DISTINCT FROM k.category_name) AS kept
FROM categories r LEFT JOIN silver_category k ON r.category_id = k.category_id
WHERE r.category_id IN (SELECT category_id FROM categories GROUP BY category_id HAVING count(DISTINCT row(category_name)) > 1)
GROUP BY r.category_id, r.category_name
UNION ALL
SELECT 'products', r.Product_ID,
       concat_ws(' | ', coalesce(r.Product_Name, ''), coalesce(r.Category_ID, ''), coalesce(r.Launch_Date, ''),
                 coalesce(CAST(r.Price AS VARCHAR), '')),
       count(*),
       bool_or(r.Product_Name IS NOT DISTINCT FROM k.product_name AND r.Category_ID IS NOT DISTINCT FROM k.category_id
               AND (CASE WHEN regexp_full_match(r.Launch_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN CAST(try_strptime(r.Launch_Date, '%Y-%m-%d') AS DATE) END) IS NOT DISTINCT FROM k.launch_date
               AND r.Price IS NOT DISTINCT FROM k.price)
FROM products r LEFT JOIN silver_products k ON r.Product_ID = k.product_id
WHERE r.Product_ID IN (SELECT Product_ID FROM products GROUP BY Product_ID
                       HAVING count(DISTINCT row(Product_Name, Category_ID, Launch_Date, Price)) > 1)
GROUP BY r.Product_ID, r.Product_Name, r.Category_ID, r.Launch_Date, r.Price
UNION ALL
SELECT 'stores', r.Store_ID,
       concat_ws(' | ', coalesce(r.Store_Name, ''), coalesce(r.City, ''), coalesce(r.Country, '')),
       count(*),
       bool_or(r.Store_Name IS NOT DISTINCT FROM k.store_name AND r.City IS NOT DISTINCT FROM k.city
               AND r.Country IS NOT DISTINCT FROM k.country)
FROM stores r LEFT JOIN silver_stores k ON r.Store_ID = k.store_id
WHERE r.Store_ID IN (SELECT Store_ID FROM stores GROUP BY Store_ID
                     HAVING count(DISTINCT row(Store_Name, City, Country)) > 1)
GROUP BY r.Store_ID, r.Store_Name, r.City, r.Country"""
)

CLAIM_TURNAROUND_BY_STATUS_SQL = with_silver(
    """SELECT w.repair_status, count(*) AS claims, avg(CAST(w.claim_date - s.sale_date AS INTEGER)) AS avg_days,
       CAST(min(w.claim_date - s.sale_date) AS INTEGER) AS min_days,
       CAST(max(w.claim_date - s.sale_date) AS INTEGER) AS max_days
FROM silver_warranty w
JOIN (SELECT sale_id, min(sale_date) AS sale_date FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY sale_id) s
  ON w.sale_id = s.sale_id
WHERE w.claim_date IS NOT NULL
GROUP BY w.repair_status"""
)

LATE_ARRIVAL_BY_STORE_SQL = with_silver(
    f"""SELECT store_id, count(*) AS sale_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - sale_date > {DEFAULT_MAX_LATE_DAYS}) AS late_rows,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - sale_date > {DEFAULT_MAX_LATE_DAYS}) AS DOUBLE) / count(*) AS late_share
FROM silver_sales WHERE sale_date IS NOT NULL GROUP BY store_id"""
)
