"""The retail model: cleaning rules of the five entities and the Gold star.

Silver keeps raw values as they are (no trimming or case folding) and only
renames, parses dates, filters and deduplicates:

- ``category``, ``products``, ``stores``: one row per non-NULL natural key;
  the survivor is the first row in ascending order of the other columns
  (text by code point, NULLs last), so reruns agree.
- ``sales``: rows with a sale id and a positive quantity; repeats are kept.
- ``warranty``: rows with a claim id and a sale id; repeats are kept.

Gold is a star: three dimensions keyed by a hash of their natural key and one
fact row per Silver sale with its store, product and category keys (NULL when
the lookup fails), list price, revenue and a 0/1 warranty-claim flag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.functions.dates import coerce_to_date, parse_day_first, parse_iso
from lumenlake.functions.keys import hash_key
from lumenlake.operators.columns import lowercase_columns, rename_columns
from lumenlake.operators.dedupe import ascending_nulls_last, keep_first_per_key
from lumenlake.operators.filters import require_not_null
from lumenlake.operators.joins import BROADCAST_MAX_ROWS, existence_flag, fits_one_task, frequent_keys, lookup, rows_within
from lumenlake.sources.raw import RawTables

PRODUCT_COLUMNS = {
    "Product_ID": "product_id",
    "Product_Name": "product_name",
    "Category_ID": "category_id",
    "Launch_Date": "launch_date",
    "Price": "price",
}
STORE_COLUMNS = {
    "Store_ID": "store_id",
    "Store_Name": "store_name",
    "City": "city",
    "Country": "country",
}

# Natural key of each Silver table.
SILVER_KEYS = {
    "category": "category_id",
    "products": "product_id",
    "sales": "sale_id",
    "stores": "store_id",
    "warranty": "claim_id",
}

DIM_CATEGORY_COLUMNS = ["category_key", "category_id", "category_name"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category_id", "launch_date", "price"]
DIM_STORE_COLUMNS = ["store_key", "store_id", "store_name", "city", "country"]
FACT_COLUMNS = [
    "sale_id",
    "sale_date",
    "store_key",
    "product_key",
    "category_key",
    "quantity",
    "price",
    "revenue",
    "has_claim",
]
GOLD_KEYS = {
    "dim_category": "category_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
}


# -- Bronze -> Silver ---------------------------------------------------------


def _first_per_key(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    others = [c for c in df.columns if c != key]
    if order is not None:
        others = order + [c for c in others if c not in order]
    return keep_first_per_key(df, [key], ascending_nulls_last(others))


def clean_category(raw: DataFrame) -> DataFrame:
    """Lower-case names, drop NULL ids, keep the first name per category id."""
    df = require_not_null(lowercase_columns(raw), ["category_id"])
    return _first_per_key(df, "category_id")


def clean_products(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Standard names, exact ISO launch date, one row per product id; bad prices kept."""
    df = rename_columns(raw, PRODUCT_COLUMNS)
    df = df.withColumn("launch_date", coerce_to_date(df, "launch_date", strict_dates))
    df = require_not_null(df, ["product_id"])
    return _first_per_key(df, "product_id", ["product_name", "category_id", "launch_date", "price"])


def clean_stores(raw: DataFrame) -> DataFrame:
    """Standard names, drop NULL ids, one row per store id; twins under other ids stay."""
    df = require_not_null(rename_columns(raw, STORE_COLUMNS), ["store_id"])
    return _first_per_key(df, "store_id", ["store_name", "city", "country"])


def sales_kept(df: DataFrame) -> DataFrame:
    """The sale rows Silver keeps: a sale id and a quantity above zero."""
    return df.where(F.col("sale_id").isNotNull() & (F.col("quantity") > 0))


def clean_sales(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Lower-case names, parse the day-first sale date, keep rows with an id and quantity > 0.

    A narrow projection and filter: no shuffle, pushed into the scan.
    """
    df = lowercase_columns(raw)
    df = sales_kept(df)
    return df.withColumn("sale_date", parse_day_first("sale_date", strict_dates))


def claims_kept(df: DataFrame) -> DataFrame:
    return df.where(F.col("claim_id").isNotNull() & F.col("sale_id").isNotNull())


def clean_warranty(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Lower-case names, parse the ISO claim date, keep rows with a claim id and sale id."""
    df = claims_kept(lowercase_columns(raw))
    return df.withColumn("claim_date", parse_iso("claim_date", strict_dates))


@dataclass
class Silver:
    """The five Silver tables of one build."""

    category: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    warranty: DataFrame

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str) -> Silver:
        raw = RawTables(spark, raw_dir)
        return cls.from_bronze(
            {
                "category": raw.categories(),
                "products": raw.products(),
                "stores": raw.stores(),
                "sales": raw.sale_records(),
                "warranty": raw.warranty_claims(),
            }
        )

    @classmethod
    def from_bronze(cls, bronze: dict[str, DataFrame]) -> Silver:
        return cls(
            category=clean_category(bronze["category"]),
            products=clean_products(bronze["products"]),
            stores=clean_stores(bronze["stores"]),
            sales=clean_sales(bronze["sales"]),
            warranty=clean_warranty(bronze["warranty"]),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "category": self.category,
            "products": self.products,
            "sales": self.sales,
            "stores": self.stores,
            "warranty": self.warranty,
        }


# -- Silver -> Gold -------------------------------------------------------------


def build_dim_category(category: DataFrame) -> DataFrame:
    return category.withColumn("category_key", hash_key("category_id")).select(*DIM_CATEGORY_COLUMNS)


def build_dim_product(products: DataFrame) -> DataFrame:
    return products.withColumn("product_key", hash_key("product_id")).select(*DIM_PRODUCT_COLUMNS)


def build_dim_store(stores: DataFrame) -> DataFrame:
    return stores.withColumn("store_key", hash_key("store_id")).select(*DIM_STORE_COLUMNS)


def dimension_sizes_bounded(
    dims: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS
) -> dict[str, bool]:
    """Which dimensions are proven small enough to broadcast (one counting job)."""
    return rows_within(dims, max_rows)


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def product_lookup(dim_product: DataFrame, dim_category: DataFrame, category_small: bool = False) -> DataFrame:
    """Product attributes the fact needs, with the category key reached through the product.

    Both sides are dimensions, so this small join happens once, before the
    facts are touched; the facts then need a single product lookup.
    """
    categories = _maybe_broadcast(dim_category.select("category_id", "category_key"), category_small)
    return dim_product.select("product_id", "product_key", "price", "category_id").join(
        categories, "category_id", "left"
    ).drop("category_id")


def build_fact_sales(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    dim_category: DataFrame,
    warranty: DataFrame,
    small: dict[str, bool] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One fact row per Silver sale row; keys come from the dimension lookups.

    ``keep`` names further columns of ``sales`` that the fact rows carry.

    Dimensions proven small (``small``, computed when not given) are joined by
    broadcast; larger ones by a shuffled join. The claim flag joins the sales
    to the distinct claimed sale ids, a shuffle on ``sale_id`` whose claims
    side is pre-aggregated map-side; claims never add rows. A sale id with very
    many rows is spread over tasks.
    """
    if small is None:
        small = dimension_sizes_bounded(
            {"dim_product": dim_product, "dim_store": dim_store, "dim_category": dim_category}
        )
    products = product_lookup(dim_product, dim_category, small["dim_category"])
    facts = sales.select("sale_id", "sale_date", "store_id", "product_id", "quantity", *keep)
    facts = lookup(facts, products, "product_id", ["product_key", "price", "category_key"], small["dim_product"])
    facts = lookup(facts, dim_store, "store_id", ["store_key"], small["dim_store"])
    frequent = [] if fits_one_task(sales) else frequent_keys(sales, "sale_id")
    facts = existence_flag(facts, warranty, "sale_id", "has_claim", frequent)
    return facts.withColumn(
        "revenue", F.col("quantity").cast("long") * F.col("price").cast("long")
    ).select(*FACT_COLUMNS, *keep)


@dataclass
class Star:
    """The Gold star of one build.

    ``small`` records which dimensions were proven small enough to broadcast;
    it is computed once per build and reused by every join on the star.
    """

    dim_category: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    fact_sales: DataFrame
    small: dict[str, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.small:
            self.small = dimension_sizes_bounded(self.dimensions())

    @classmethod
    def from_silver(cls, silver: Silver) -> Star:
        dim_category = build_dim_category(silver.category)
        dim_product = build_dim_product(silver.products)
        dim_store = build_dim_store(silver.stores)
        dims = {"dim_category": dim_category, "dim_product": dim_product, "dim_store": dim_store}
        small = dimension_sizes_bounded(dims)
        fact = build_fact_sales(silver.sales, dim_product, dim_store, dim_category, silver.warranty, small)
        return cls(dim_category, dim_product, dim_store, fact, small)

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_category": self.dim_category, "dim_product": self.dim_product, "dim_store": self.dim_store}

    def side(self, name: str, *columns: str) -> DataFrame:
        """Columns of a dimension, marked for broadcast when it was proven small."""
        dim = self.dimensions()[name]
        return _maybe_broadcast(dim.select(*columns) if columns else dim, self.small.get(name, False))

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str) -> Star:
        return cls.from_silver(Silver.from_raw(spark, raw_dir))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_category": self.dim_category,
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "fact_sales": self.fact_sales,
        }

    def register_views(self) -> None:
        """Expose the four Gold tables to SQL under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def repeated_surrogate_keys(dim: DataFrame, key: str) -> DataFrame:
    """Surrogate keys that occur on more than one dimension row."""
    return dim.groupBy(key).count().where(F.col("count") > 1)


# -- Queries over raw tables --------------------------------------------------


def silver_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned categories."""
    return clean_category(RawTables(spark, raw_dir).categories())


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned products."""
    return clean_products(RawTables(spark, raw_dir).products())


def silver_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned stores."""
    return clean_stores(RawTables(spark, raw_dir).stores())


def silver_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sale records."""
    return clean_sales(RawTables(spark, raw_dir).sale_records())


def silver_warranty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned warranty claims."""
    return clean_warranty(RawTables(spark, raw_dir).warranty_claims())


def dim_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category dimension."""
    return build_dim_category(silver_category(spark, raw_dir))


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension (keeps the natural category id, no category key)."""
    return build_dim_product(silver_products(spark, raw_dir))


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store dimension."""
    return build_dim_store(silver_stores(spark, raw_dir))


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales fact built from the raw tables."""
    return Star.from_raw(spark, raw_dir).fact_sales


# -- Reference SQL (DuckDB) -----------------------------------------------------
# The same model written as plain SQL over the raw tables registered as views
# under their landing names. Tests run these in DuckDB and compare the results
# with the Spark plans above.


def sql_hash_key(column: str) -> str:
    """DuckDB form of ``hash_key``: first 15 hex digits of the MD5, as a bigint."""
    return f"CAST('0x' || substr(md5({column}), 1, 15) AS BIGINT)"


def sql_exact_date(column: str, regex: str, layout: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{regex}') THEN CAST(try_strptime({column}, '{layout}') AS DATE) END"


SQL_SALE_DATE = sql_exact_date("Sale_Date", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y")
SQL_CLAIM_DATE = sql_exact_date("Claim_Date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")
SQL_LAUNCH_DATE = sql_exact_date("Launch_Date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")

SILVER_CTES_SQL = f"""
silver_category AS (
    SELECT category_id, category_name FROM categories
    WHERE category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY category_name ASC NULLS LAST) = 1
),
silver_products AS (
    SELECT * FROM (
        SELECT Product_ID AS product_id, Product_Name AS product_name, Category_ID AS category_id,
               {SQL_LAUNCH_DATE} AS launch_date, Price AS price
        FROM products WHERE Product_ID IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name ASC NULLS LAST, category_id ASC NULLS LAST,
                 launch_date ASC NULLS LAST, price ASC NULLS LAST) = 1
),
silver_stores AS (
    SELECT Store_ID AS store_id, Store_Name AS store_name, City AS city, Country AS country
    FROM stores WHERE Store_ID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY Store_ID
        ORDER BY Store_Name ASC NULLS LAST, City ASC NULLS LAST, Country ASC NULLS LAST) = 1
),
silver_sales AS (
    SELECT Sale_ID AS sale_id, {SQL_SALE_DATE} AS sale_date, Store_ID AS store_id,
           Product_ID AS product_id, Quantity AS quantity, Loaded_At AS loaded_at
    FROM sale_records WHERE Sale_ID IS NOT NULL AND Quantity > 0
),
silver_warranty AS (
    SELECT Claim_ID AS claim_id, {SQL_CLAIM_DATE} AS claim_date, Sale_ID AS sale_id,
           Repair_Status AS repair_status, Loaded_At AS loaded_at
    FROM warranty_claims WHERE Claim_ID IS NOT NULL AND Sale_ID IS NOT NULL
)"""

STAR_CTES_SQL = SILVER_CTES_SQL + f""",
dim_category AS (
    SELECT {sql_hash_key('category_id')} AS category_key, category_id, category_name FROM silver_category
),
dim_product AS (
    SELECT {sql_hash_key('product_id')} AS product_key, product_id, product_name, category_id, launch_date, price
    FROM silver_products
),
dim_store AS (
    SELECT {sql_hash_key('store_id')} AS store_key, store_id, store_name, city, country FROM silver_stores
),
claimed_sales AS (SELECT DISTINCT sale_id FROM silver_warranty),
fact_sales AS (
    SELECT s.sale_id, s.sale_date, ds.store_key, dp.product_key, dc.category_key, s.quantity, dp.price,
           CAST(s.quantity AS BIGINT) * CAST(dp.price AS BIGINT) AS revenue,
           CAST(CASE WHEN c.sale_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_claim
    FROM silver_sales s
    LEFT JOIN dim_product dp ON s.product_id = dp.product_id
    LEFT JOIN dim_store ds ON s.store_id = ds.store_id
    LEFT JOIN dim_category dc ON dp.category_id = dc.category_id
    LEFT JOIN claimed_sales c ON s.sale_id = c.sale_id
)"""


def with_silver(body: str, ctes: str = "") -> str:
    """A query over the Silver CTEs, with optional further CTEs (``name AS (...)``)."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {SILVER_CTES_SQL}{extra}\n{body}"


def with_star(body: str, ctes: str = "") -> str:
    """A query over the Silver and Gold CTEs, with optional further CTEs."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {STAR_CTES_SQL}{extra}\n{body}"


SILVER_CATEGORY_SQL = with_silver("SELECT * FROM silver_category")
SILVER_PRODUCTS_SQL = with_silver("SELECT * FROM silver_products")
SILVER_STORES_SQL = with_silver("SELECT * FROM silver_stores")
SILVER_SALES_SQL = with_silver("SELECT * FROM silver_sales")
SILVER_WARRANTY_SQL = with_silver("SELECT * FROM silver_warranty")
DIM_CATEGORY_SQL = with_star("SELECT * FROM dim_category")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_STORE_SQL = with_star("SELECT * FROM dim_store")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
