"""Layer refreshes: raw -> Bronze -> Silver -> Gold, then the quality gate.

Each stage reads only complete tables of the previous layer and replaces its
own tables whole; it can run alone or as part of ``refresh_lake``.

- Bronze lands the raw rows and columns unchanged. A missing input is
  reported as ``skipped`` and never stops the other tables.
- Silver checks that all five Bronze inputs exist before its first write,
  then writes the five cleaned tables and, beside them, the rejected rows.
- Gold writes the three dimensions, re-reads them, verifies that surrogate
  keys are unique and only then builds and writes the fact from the very
  keys it stored. The fact is stored partitioned by the month of its sale
  date (a storage-only ``sale_month`` column, dropped on read) so that
  backfills and incremental merges replace only the months they touch. Each
  row also keeps the load that brought its sale, so that a merge can tell
  whether the fact already has it.

A rerun after a stop needs no cleanup: every stage rewrites its tables from
the stage before, in order, and tables without a commit mark are never read.

Sales and claims can also arrive as single loads (``add_load``), from merged
batches or streams. Bronze keeps their raw rows beside those of the full
ingest, so a rerun of Silver has them too. A new full ingest replaces
everything that landed before it; it also forgets which batches were merged,
so that a batch missing from the new raw tables can be merged again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.plans.audit import rejected_claims, rejected_rows, rejected_sales
from lumenlake.plans.quality import GateResult, run_gate
from lumenlake.plans.retail import (
    FACT_COLUMNS,
    GOLD_KEYS,
    Silver,
    Star,
    build_dim_category,
    build_dim_product,
    build_dim_store,
    build_fact_sales,
    clean_sales,
    clean_warranty,
    repeated_surrogate_keys,
    with_star,
)
from lumenlake.session import new_work_dir
from lumenlake.sources.lake import IncompleteTableError, Lake
from lumenlake.sources.raw import BRONZE_TO_RAW, RawTables

BRONZE_REPORT_SCHEMA = "table_name string, status string, row_count bigint"
COUNT_REPORT_SCHEMA = "table_name string, row_count bigint"
LAKE_REPORT_SCHEMA = "layer string, table_name string, row_count bigint"
SILVER_TABLES = ["category", "products", "sales", "stores", "warranty"]
GOLD_TABLES = ["dim_category", "dim_product", "dim_store", "fact_sales"]
FACT_PARTITION = "sale_month"
REJECTS_TABLE = "rejects"
# Silver sales, claims and rejects are stored partitioned by the load that brought
# them (a storage-only column, dropped on read): the full ingest is one load, and
# each batch adds its own partition, which a rerun replaces.
LOAD_PARTITION = "load_batch"
FULL_LOAD = "full"
# Bronze tables with the raw rows of single loads.
LATER_LOADS = {"sales": "sales_loads", "warranty": "warranty_loads"}
BATCH_LOG = "_applied_batches"
BATCH_LOG_SCHEMA = "batch_id string, applied_at timestamp"
# A change of some of the fact's months that has been staged but not yet published in full.
PENDING = "_pending_months"
PENDING_SCHEMA = "batch_id string, sale_month string"


class DuplicateSurrogateKeyError(RuntimeError):
    """Two dimension rows share a surrogate key; the fact is not written."""


# -- Stages ------------------------------------------------------------------------------


def ingest_bronze(raw: RawTables, lake: Lake) -> list[tuple]:
    """Land each raw table unchanged; ``(table_name, status, row_count)`` per Bronze table."""
    present = {bronze: raw_name for bronze, raw_name in BRONZE_TO_RAW.items() if raw.exists(raw_name)}
    _forget_loads(lake, [table for table in LATER_LOADS if table in present])
    written = lake.write_all({("bronze", b): raw.landed(r) for b, r in present.items()})
    return [
        (b, "written", written[("bronze", b)]) if b in present else (b, "skipped", None) for b in BRONZE_TO_RAW
    ]


def _forget_loads(lake: Lake, tables: list[str]) -> None:
    """Empty the batch log, then the later loads of the Bronze ``tables``.

    In this order a stop in between loses nothing: a batch that the log does
    not name can be merged again.
    """
    if tables and lake.is_complete("gold", BATCH_LOG):
        lake.write(lake.spark.createDataFrame([], BATCH_LOG_SCHEMA), "gold", BATCH_LOG)
    for later in (LATER_LOADS[table] for table in tables):
        if lake.is_complete("bronze", later):
            none = lake.spark.createDataFrame([], lake.read("bronze", later).schema)
            lake.write(none, "bronze", later, [LOAD_PARTITION])


def read_bronze(lake: Lake) -> dict[str, DataFrame]:
    """The Bronze tables; sales and claims hold every load, named in LOAD_PARTITION."""
    missing = [t for t in BRONZE_TO_RAW if not lake.is_complete("bronze", t)]
    if missing:
        raise IncompleteTableError(f"Bronze inputs missing or incomplete: {', '.join(missing)}")
    bronze = {t: lake.read("bronze", t) for t in BRONZE_TO_RAW}
    for table, later in LATER_LOADS.items():
        bronze[table] = bronze[table].withColumn(LOAD_PARTITION, F.lit(FULL_LOAD))
        if lake.is_complete("bronze", later):
            bronze[table] = bronze[table].unionByName(lake.read("bronze", later), allowMissingColumns=True)
    return bronze


def refresh_silver(lake: Lake) -> list[tuple]:
    """Clean Bronze into Silver; fails before any write when an input is missing."""
    bronze = read_bronze(lake)
    silver = Silver.from_bronze(bronze)
    tables = {("silver", name): df for name, df in silver.tables().items()}
    tables[("silver", REJECTS_TABLE)] = rejected_rows(bronze["sales"], bronze["warranty"], [LOAD_PARTITION])
    partitions = {("silver", name): [LOAD_PARTITION] for name in (*LATER_LOADS, REJECTS_TABLE)}
    written = lake.write_all(tables, partitions)
    return [(name, written[("silver", name)]) for name in silver.tables()]


def read_silver(lake: Lake, with_loads: bool = False) -> Silver:
    """The Silver tables; ``with_loads`` leaves the load of each sale and claim in LOAD_PARTITION."""
    missing = [t for t in SILVER_TABLES if not lake.is_complete("silver", t)]
    if missing:
        raise IncompleteTableError(f"Silver inputs missing or incomplete: {', '.join(missing)}")
    return Silver(
        category=lake.read("silver", "category"),
        products=lake.read("silver", "products"),
        stores=lake.read("silver", "stores"),
        sales=lake.read("silver", "sales") if with_loads else read_appended_silver(lake, "sales"),
        warranty=lake.read("silver", "warranty") if with_loads else read_appended_silver(lake, "warranty"),
    )


def read_appended_silver(lake: Lake, table: str) -> DataFrame:
    """A Silver table kept by load, with every load's rows and the load column dropped."""
    return lake.read("silver", table).drop(LOAD_PARTITION)


def _like_stored(rows: DataFrame, lake: Lake, layer: str, table: str) -> DataFrame:
    """``rows`` with the columns of a stored table, so that all its files agree."""
    if not lake.is_complete(layer, table):
        return rows
    stored = lake.read(layer, table).schema
    return rows.select(*(f.name if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in stored))


def add_load(lake: Lake, load: str, landed: dict[str, DataFrame]) -> None:
    """Land raw ``sales`` or ``warranty`` rows in Bronze as one load and clean them into Silver.

    The rows that cleaning drops go to the rejects. Other loads are left
    alone, and a load that is added again replaces its earlier rows. A column
    that Silver has not had before stays in Bronze until Silver is refreshed.
    """
    cleaners = {"sales": (clean_sales, rejected_sales), "warranty": (clean_warranty, rejected_claims)}
    rejects = []
    for table, rows in landed.items():
        lake.publish(rows.withColumn(LOAD_PARTITION, F.lit(load)), "bronze", LATER_LOADS[table], [LOAD_PARTITION])
        stored = lake.read("bronze", LATER_LOADS[table]).where(F.col(LOAD_PARTITION) == load)
        clean, reject = cleaners[table]
        lake.publish(_like_stored(clean(stored), lake, "silver", table), "silver", table, [LOAD_PARTITION])
        rejects.append(reject(stored, [LOAD_PARTITION]))
    lake.publish(reduce(DataFrame.unionByName, rejects), "silver", REJECTS_TABLE, [LOAD_PARTITION])


def read_fact(lake: Lake) -> DataFrame:
    """The stored fact in its published column order (storage-only columns dropped)."""
    return lake.read("gold", "fact_sales").select(*FACT_COLUMNS)


def with_fact_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_PARTITION, F.date_format(F.trunc("sale_date", "month"), "yyyy-MM"))


def read_gold(lake: Lake) -> Star:
    return Star(
        dim_category=lake.read("gold", "dim_category"),
        dim_product=lake.read("gold", "dim_product"),
        dim_store=lake.read("gold", "dim_store"),
        fact_sales=read_fact(lake),
    )


def write_fact(lake: Lake, fact: DataFrame) -> int:
    """Write fact rows partitioned by sale month.

    The rebalance lets adaptive execution split a heavy month over several
    tasks and merge light ones, so each month gets few, well-sized files.
    """
    partitioned = with_fact_partition(fact).hint("rebalance", FACT_PARTITION)
    return lake.write(partitioned, "gold", "fact_sales", partition_by=[FACT_PARTITION])


def check_unique_keys(dims: dict[str, DataFrame]) -> None:
    """Fail when any dimension repeats a surrogate key; one job for all dimensions."""
    repeats = [
        repeated_surrogate_keys(df, GOLD_KEYS[name]).select(F.lit(name).alias("dimension")).limit(1)
        for name, df in dims.items()
    ]
    found = sorted({r.dimension for r in reduce(lambda a, b: a.unionByName(b), repeats).collect()})
    if found:
        raise DuplicateSurrogateKeyError(f"repeated surrogate keys in {', '.join(found)}")


def refresh_gold(lake: Lake) -> list[tuple]:
    """Dimensions first, then the fact built from the stored dimension keys."""
    silver = read_silver(lake, with_loads=True)
    built = {
        "dim_category": build_dim_category(silver.category),
        "dim_product": build_dim_product(silver.products),
        "dim_store": build_dim_store(silver.stores),
    }
    written = lake.write_all({("gold", name): df for name, df in built.items()})
    report = [(name, written[("gold", name)]) for name in built]
    stored = {name: lake.read("gold", name) for name in built}
    check_unique_keys(stored)
    fact = build_fact_sales(
        silver.sales,
        stored["dim_product"],
        stored["dim_store"],
        stored["dim_category"],
        silver.warranty,
        keep=(LOAD_PARTITION,),
    )
    if lake.is_complete("gold", PENDING):  # whatever it held, the new fact replaces it
        lake.write(lake.spark.createDataFrame([], PENDING_SCHEMA), "gold", PENDING)
    report.append(("fact_sales", write_fact(lake, fact)))
    return report


@dataclass
class RefreshResult:
    report: DataFrame
    gate: GateResult | None


def refresh_lake(
    spark: SparkSession, raw: RawTables, lake: Lake, skip_dq: bool = False, fail_dq: bool = False
) -> RefreshResult:
    """Ingest, clean and model in that order, then run the quality gate unless skipped.

    Quality failures never undo writes; with ``fail_dq`` the gate raises after
    all writes and all rules.
    """
    rows = [("bronze", t, n) for t, status, n in ingest_bronze(raw, lake) if status == "written"]
    rows += [("silver", t, n) for t, n in refresh_silver(lake)]
    rows += [("gold", t, n) for t, n in refresh_gold(lake)]
    report = spark.createDataFrame(rows, LAKE_REPORT_SCHEMA)
    gate = None
    if not skip_dq:
        gate = run_gate(read_silver(lake), read_gold(lake), "all", fail_on_error=fail_dq)
    return RefreshResult(report, gate)


def with_column_names(report: DataFrame, lake: Lake) -> DataFrame:
    """A refresh report with each table's published column names, in code-point order."""
    hidden = (LOAD_PARTITION, FACT_PARTITION)
    names = [
        (layer, table, sorted(c for c in lake.read(layer, table).columns if c not in hidden))
        for layer, table in report.select("layer", "table_name").collect()
    ]
    columns = lake.spark.createDataFrame(names, "layer string, table_name string, columns array<string>")
    return report.join(columns, ["layer", "table_name"])


# -- Queries over raw tables ---------------------------------------------------------------


def _lake(spark: SparkSession, lake_root: str | None, fmt: str, prefix: str = "") -> Lake:
    return Lake(spark, lake_root or new_work_dir(spark, "lake"), prefix, fmt)


def bronze_ingest(spark: SparkSession, raw_dir: str, lake_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land the five raw tables in Bronze; report written or skipped and rows per table."""
    lake = _lake(spark, lake_root, fmt)
    return spark.createDataFrame(ingest_bronze(RawTables(spark, raw_dir), lake), BRONZE_REPORT_SCHEMA)


def silver_refresh(spark: SparkSession, raw_dir: str, lake_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land Bronze if this lake has none, then clean it into Silver; rows written per table."""
    lake = _lake(spark, lake_root, fmt)
    if not all(lake.is_complete("bronze", t) for t in BRONZE_TO_RAW):
        ingest_bronze(RawTables(spark, raw_dir), lake)
    return spark.createDataFrame(refresh_silver(lake), COUNT_REPORT_SCHEMA)


def gold_refresh(spark: SparkSession, raw_dir: str, lake_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build Silver if this lake has none, then write the Gold star; rows written per table."""
    lake = _lake(spark, lake_root, fmt)
    if not all(lake.is_complete("silver", t) for t in SILVER_TABLES):
        if not all(lake.is_complete("bronze", t) for t in BRONZE_TO_RAW):
            ingest_bronze(RawTables(spark, raw_dir), lake)
        refresh_silver(lake)
    return spark.createDataFrame(refresh_gold(lake), COUNT_REPORT_SCHEMA)


def lake_refresh_run(
    spark: SparkSession,
    raw_dir: str,
    lake_root: str | None = None,
    fmt: str = "parquet",
    skip_dq: bool = False,
    fail_dq: bool = False,
) -> DataFrame:
    """The whole refresh; one row per table written (14 in all)."""
    return refresh_lake(spark, RawTables(spark, raw_dir), _lake(spark, lake_root, fmt), skip_dq, fail_dq).report


def store_and_read_back(df: DataFrame, lake: Lake, layer: str, table: str) -> DataFrame:
    """Replace ``<layer>/<table>`` with ``df`` and read it back from the same address."""
    lake.write(df, layer, table)
    return lake.read(layer, table)


def lake_uri_roundtrip(
    spark: SparkSession,
    raw_dir: str,
    root: str | None = None,
    prefix: str = "roundtrip",
    layer: str = "bronze",
    table: str = "sales",
    fmt: str = "parquet",
) -> DataFrame:
    """Store the raw sale records under a ``file://`` root and read them back."""
    if root is None:
        base = new_work_dir(spark, "uri")
        root = base if "://" in base else f"file://{base}"
    lake = Lake(spark, root, prefix, fmt)
    return store_and_read_back(RawTables(spark, raw_dir).sale_records(), lake, layer, table)


# -- Reference SQL (DuckDB) -----------------------------------------------------------------


def _count_rows_sql(rows: list[tuple[str, str]], with_layer: str | None = None, with_status: bool = False) -> str:
    parts = []
    for name, source in rows:
        cols = []
        if with_layer:
            cols.append(f"'{with_layer}' AS layer")
        cols.append(f"'{name}' AS table_name")
        if with_status:
            cols.append("'written' AS status")
        cols.append("count(*) AS row_count")
        parts.append(f"SELECT {', '.join(cols)} FROM {source}")
    return "\nUNION ALL\n".join(parts)


_BRONZE_SOURCES = list(BRONZE_TO_RAW.items())
_SILVER_SOURCES = [(t, f"silver_{t}") for t in SILVER_TABLES]
_GOLD_SOURCES = [(t, t) for t in GOLD_TABLES]

BRONZE_INGEST_SQL = _count_rows_sql(_BRONZE_SOURCES, with_status=True)
SILVER_REFRESH_SQL = with_star(_count_rows_sql(_SILVER_SOURCES))
GOLD_REFRESH_SQL = with_star(_count_rows_sql(_GOLD_SOURCES))
LAKE_REFRESH_RUN_SQL = with_star(
    "\nUNION ALL\n".join(
        [
            _count_rows_sql(_BRONZE_SOURCES, "bronze"),
            _count_rows_sql(_SILVER_SOURCES, "silver"),
            _count_rows_sql(_GOLD_SOURCES, "gold"),
        ]
    )
)
LAKE_URI_ROUNDTRIP_SQL = "SELECT * FROM sale_records"
