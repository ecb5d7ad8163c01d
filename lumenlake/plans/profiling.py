"""Layer profiles: row counts, column types, NULL keys and a few measures.

Each table is profiled by one aggregation whose single result row is turned
into ``(table_name, metric, column_name, value)`` rows; column types come from
the schema. Each table is profiled by a job of its own, so one that cannot be
read, or has a damaged file, yields one ``error`` row beside the others' profiles.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.operators.columns import find_column
from lumenlake.plans import retail
from lumenlake.plans.quality import REFERENTIAL, with_dimension_markers
from lumenlake.plans.retail import GOLD_KEYS, SILVER_KEYS, Star
from lumenlake.sources.raw import RawTables

PARALLEL_TABLES = 4
PROFILE_SCHEMA = "table_name string, metric string, column_name string, value string"

Loader = Callable[[], DataFrame]


def _metric(metric: str, column: str, value: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"), F.lit(column).alias("column_name"), value.cast("string").alias("value")
    )


def profile_frame(
    table: str,
    df: DataFrame,
    null_columns: list[tuple[str, str]],
    measures: list[tuple[str, str, Column]] | None = None,
) -> DataFrame:
    """One aggregation over ``df`` turned into profile rows.

    ``null_columns`` pairs a column of ``df`` with the name to report it under;
    ``measures`` adds ``(metric, column_name, aggregate)`` rows.
    """
    measures = measures or []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, (c, _) in enumerate(null_columns)]
    aggs += [agg.alias(f"_m{i}") for i, (_, _, agg) in enumerate(measures)]
    metrics = [_metric("row_count", "*", F.col("_rows"))]
    metrics += [_metric("column_type", name, F.lit(dtype)) for name, dtype in df.dtypes]
    metrics += [_metric("null_count", shown, F.col(f"_null{i}")) for i, (_, shown) in enumerate(null_columns)]
    metrics += [_metric(metric, column, F.col(f"_m{i}")) for i, (metric, column, _) in enumerate(measures)]
    return df.agg(*aggs).select(F.inline(F.array(*metrics))).select(F.lit(table).alias("table_name"), "*")


def profile_each(spark: SparkSession, builds: dict[str, Loader]) -> DataFrame:
    """The profiles of several tables, read at the same time; an error row for each that fails."""

    def rows(table: str) -> list[tuple]:
        try:
            return [tuple(row) for row in builds[table]().collect()]
        except Exception as error:  # whatever is wrong with one table must not stop the others
            message = str(error).strip().splitlines() or [""]
            return [(table, "error", "*", f"{type(error).__name__}: {message[0]}")]

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        return spark.createDataFrame([row for found in pool.map(rows, builds) for row in found], PROFILE_SCHEMA)


def profile_bronze_tables(spark: SparkSession, loaders: dict[str, Loader]) -> DataFrame:
    """Row count, column types and NULL count of the key found ignoring case."""

    def build(name: str, load: Loader) -> DataFrame:
        df = load()
        key = find_column(df, SILVER_KEYS[name])
        return profile_frame(name, df, [(key, key)] if key else [])

    return profile_each(spark, {n: (lambda n=n, l=l: build(n, l)) for n, l in loaders.items()})


def profile_silver_tables(spark: SparkSession, loaders: dict[str, Loader]) -> DataFrame:
    """As Bronze with exact lower-case keys, plus the smallest sales quantity."""

    def build(name: str, load: Loader) -> DataFrame:
        df = load()
        key = SILVER_KEYS[name]
        nulls = [(key, key)] if key in df.columns else []
        extra = [("min", "quantity", F.min("quantity"))] if name == "sales" else []
        return profile_frame(name, df, nulls, extra)

    return profile_each(spark, {n: (lambda n=n, l=l: build(n, l)) for n, l in loaders.items()})


FACT_NULL_COLUMNS = ["sale_id", "store_key", "product_key", "category_key", "revenue", "has_claim"]


def profile_gold_tables(spark: SparkSession, dimensions: dict[str, Loader], star_loader: Callable[[], Star]) -> DataFrame:
    """Dimensions: rows, types, NULL surrogate keys. Fact: also total revenue and orphans.

    Each dimension is loaded by itself, so one that can be read is profiled
    even if the fact or another dimension cannot.
    """

    def dimension_profile(name: str, load: Loader) -> DataFrame:
        return profile_frame(name, load(), [(GOLD_KEYS[name], GOLD_KEYS[name])])

    builds = {n: (lambda n=n, l=l: dimension_profile(n, l)) for n, l in dimensions.items()}

    def fact_profile() -> DataFrame:
        marked = with_dimension_markers(star_loader())
        measures = [("sum", "revenue", F.sum("revenue"))]
        measures += [("orphan_count", key, F.count_if(~F.col(f"_in_{dim}"))) for key, dim in REFERENTIAL]
        profile = profile_frame("fact_sales", marked, [(c, c) for c in FACT_NULL_COLUMNS], measures)
        # Column types describe the stored fact, not the helper markers.
        return profile.where(~((F.col("metric") == "column_type") & F.col("column_name").startswith("_in_")))

    return profile_each(spark, builds | {"fact_sales": fact_profile})


# -- Queries over raw tables ----------------------------------------------------------


def profile_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile of the Bronze tables, which hold the raw rows unchanged."""
    return profile_bronze_tables(spark, RawTables(spark, raw_dir).bronze_loaders())


def profile_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile of the cleaned tables, each read by itself."""
    cleaners = {
        "category": retail.silver_category,
        "products": retail.silver_products,
        "stores": retail.silver_stores,
        "sales": retail.silver_sales,
        "warranty": retail.silver_warranty,
    }
    return profile_silver_tables(spark, {n: (lambda clean=clean: clean(spark, raw_dir)) for n, clean in cleaners.items()})


def profile_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile of the star built from the raw tables."""
    builders = {"dim_category": retail.dim_category, "dim_product": retail.dim_product, "dim_store": retail.dim_store}
    dimensions = {n: (lambda build=build: build(spark, raw_dir)) for n, build in builders.items()}
    return profile_gold_tables(spark, dimensions, lambda: Star.from_raw(spark, raw_dir))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

_SILVER_TYPES = {
    "category": [("category_id", "string"), ("category_name", "string")],
    "products": [("product_id", "string"), ("product_name", "string"), ("category_id", "string"),
                 ("launch_date", "date"), ("price", "int")],
    "sales": [("sale_id", "string"), ("sale_date", "date"), ("store_id", "string"), ("product_id", "string"),
              ("quantity", "int"), ("loaded_at", "timestamp_ntz")],
    "stores": [("store_id", "string"), ("store_name", "string"), ("city", "string"), ("country", "string")],
    "warranty": [("claim_id", "string"), ("claim_date", "date"), ("sale_id", "string"),
                 ("repair_status", "string"), ("loaded_at", "timestamp_ntz")],
}
_GOLD_TYPES = {
    "dim_category": [("category_key", "bigint"), ("category_id", "string"), ("category_name", "string")],
    "dim_product": [("product_key", "bigint"), ("product_id", "string"), ("product_name", "string"),
                    ("category_id", "string"), ("launch_date", "date"), ("price", "int")],
    "dim_store": [("store_key", "bigint"), ("store_id", "string"), ("store_name", "string"),
                  ("city", "string"), ("country", "string")],
    "fact_sales": [("sale_id", "string"), ("sale_date", "date"), ("store_key", "bigint"),
                   ("product_key", "bigint"), ("category_key", "bigint"), ("quantity", "int"),
                   ("price", "int"), ("revenue", "bigint"), ("has_claim", "int")],
}


def _profile_sql(table, source, columns, null_columns, measures=()) -> list[str]:
    head = f"SELECT '{table}' AS table_name, "
    parts = [f"{head}'row_count' AS metric, '*' AS column_name, CAST(count(*) AS VARCHAR) AS value FROM {source}"]
    parts += [f"{head}'column_type', '{c}', '{t}'" for c, t in columns]
    parts += [
        f"{head}'null_count', '{shown}', CAST(count(*) FILTER (WHERE {expr} IS NULL) AS VARCHAR) FROM {source}"
        for expr, shown in null_columns
    ]
    parts += [f"{head}'{metric}', '{col}', CAST({expr} AS VARCHAR) FROM {source}" for metric, col, expr in measures]
    return parts


def _raw_profile_sql() -> str:
    from lumenlake.sources.raw import BRONZE_TO_RAW, RAW_SCHEMAS

    parts = []
    for bronze, raw_name in BRONZE_TO_RAW.items():
        schema = RAW_SCHEMAS[raw_name]
        columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        key = next(f.name for f in schema.fields if f.name.lower() == SILVER_KEYS[bronze])
        parts += _profile_sql(bronze, raw_name, columns, [(key, key)])
    return "\nUNION ALL\n".join(parts)


def _silver_profile_sql() -> str:
    from lumenlake.plans.retail import with_silver

    parts = []
    for table, columns in _SILVER_TYPES.items():
        key = SILVER_KEYS[table]
        measures = [("min", "quantity", "min(quantity)")] if table == "sales" else []
        parts += _profile_sql(table, f"silver_{table}", columns, [(key, key)], measures)
    return with_silver("\nUNION ALL\n".join(parts))


def _gold_profile_sql() -> str:
    from lumenlake.plans.quality import REFERENTIAL_SQL
    from lumenlake.plans.retail import with_star

    parts = []
    for table in ("dim_category", "dim_product", "dim_store"):
        key = GOLD_KEYS[table]
        parts += _profile_sql(table, table, _GOLD_TYPES[table], [(key, key)])
    measures = [("sum", "revenue", "sum(revenue)")]
    measures += [("orphan_count", key, f"count(*) FILTER (WHERE {REFERENTIAL_SQL[key]})") for key, _ in REFERENTIAL]
    parts += _profile_sql(
        "fact_sales", "fact_sales f", _GOLD_TYPES["fact_sales"], [(c, c) for c in FACT_NULL_COLUMNS], measures
    )
    return with_star("\nUNION ALL\n".join(parts))


PROFILE_BRONZE_SQL = _raw_profile_sql()
PROFILE_SILVER_SQL = _silver_profile_sql()
PROFILE_GOLD_SQL = _gold_profile_sql()
