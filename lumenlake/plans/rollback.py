"""Taking a faulty load back out of the lake.

A load is every sale and claim that landed on one day. Its rows are removed from
Gold first, then from Silver, then from Bronze, so that until the end the layers
below still tell what has to go: after a stop at any moment, the same call
finishes the work. Of the fact only the months are rebuilt in which sales
go or may lose their claim flag, and tables without rows of the load are not
written at all. Dimensions and their keys stay as stored.

A batch that was merged stays in the log of merged batches. So merging the
faulty batch again does nothing, and a corrected one needs a name of its own.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.functions.dates import wall_clock
from lumenlake.plans.compaction import PARTITIONS
from lumenlake.plans.increments import finish_pending, in_months, replace_months, sale_months
from lumenlake.plans.refresh import (
    FACT_PARTITION,
    LAKE_REFRESH_RUN_SQL,
    LATER_LOADS,
    LOAD_PARTITION,
    REJECTS_TABLE,
    read_bronze,
    read_gold,
    read_silver,
    refresh_lake,
    with_fact_partition,
)
from lumenlake.plans.retail import build_fact_sales
from lumenlake.session import new_work_dir
from lumenlake.sources.lake import PARALLEL_WRITES, Lake
from lumenlake.sources.raw import RawTables

ROLLBACK_SCHEMA = "layer string, table_name string, rows_before bigint, rows_removed bigint"
# Tables that hold rows of loads, in the order in which a load leaves them; the fact goes before all of them.
LOADED_TABLES = [
    ("silver", REJECTS_TABLE),
    *(("silver", table) for table in LATER_LOADS),
    *(("bronze", later) for later in LATER_LOADS.values()),
    *(("bronze", table) for table in LATER_LOADS),
]


def _landed_on(day: dt.date) -> Column:
    """Whether a row landed on ``day``, as a range that file statistics can answer."""
    start = dt.datetime.combine(day, dt.time())
    return (F.col("loaded_at") >= wall_clock(start)) & (F.col("loaded_at") < wall_clock(start + dt.timedelta(days=1)))


def _landed_otherwise(day: dt.date) -> Column:
    return ~F.coalesce(_landed_on(day), F.lit(False))


def _table_counts(lake: Lake) -> dict[tuple[str, str], int]:
    """Rows of each of the lake's tables, taken from the files' own counts."""
    tables = {("bronze", name): df for name, df in read_bronze(lake).items()}
    tables |= {("silver", name): df for name, df in read_silver(lake).tables().items()}
    tables |= {("gold", name): df for name, df in read_gold(lake).tables().items()}
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        return dict(zip(tables, pool.map(DataFrame.count, tables.values()), strict=True))


def _remove_from_fact(lake: Lake, day: dt.date) -> None:
    silver = read_silver(lake, with_loads=True)
    faulty = _landed_on(day)
    star = read_gold(lake)
    claimed = silver.warranty.where(faulty).select("sale_id").distinct()
    months = sale_months(silver.sales.where(faulty)) | sale_months(star.fact_sales.join(claimed, "sale_id", "left_semi"))
    if not months:
        return
    sales = silver.sales.where(_landed_otherwise(day))
    if sales.isEmpty():
        lake.rewrite(lake.read("gold", "fact_sales").limit(0), "gold", "fact_sales", [FACT_PARTITION])
        return
    in_changed = with_fact_partition(sales).where(in_months(months))
    dims = (star.dim_product, star.dim_store, star.dim_category)
    rebuilt = build_fact_sales(in_changed, *dims, silver.warranty.where(_landed_otherwise(day)), star.small, keep=(LOAD_PARTITION,))
    replace_months(lake, months, rebuilt, None)


def _remove_from_table(lake: Lake, layer: str, table: str, day: dt.date) -> None:
    """Rewrite the partitions of a table that hold rows of the load, without these rows."""
    stored = lake.read(layer, table)
    column = PARTITIONS.get((layer, table))
    faulty, kept = stored.where(_landed_on(day)), stored.where(_landed_otherwise(day))
    if faulty.isEmpty():
        return
    emptied = set()
    if column and not kept.isEmpty():
        loads = {row[0] for row in faulty.select(column).distinct().collect()}  # names of a single day's loads
        kept = kept.where(F.col(column).isin(*loads))
        emptied = loads - {row[0] for row in kept.select(column).distinct().collect()}
        if emptied == loads:
            kept = None
    if kept is not None:
        # Files are copied without a shuffle, so that they keep narrow ranges of arrival times.
        lake.rewrite(kept, layer, table, [column] if column else None)
    for load in emptied:
        lake.clear_partition(layer, table, column, load)


def roll_back_load(lake: Lake, day: dt.date) -> DataFrame:
    """Remove the sales and claims that landed on ``day``; rows before and rows removed per table.

    Repeating it removes nothing more. Every other copy and version of a sale
    stays, and ``has_claim`` returns to 0 where only removed claims had set it.
    """
    present = [table for table in LOADED_TABLES if lake.is_stored(*table)]
    for layer, table in [*present, ("gold", "fact_sales")]:
        column = PARTITIONS.get((layer, table))
        lake.finish_rewrite(layer, table, [column] if column else None)
    finish_pending(lake)
    for table in LATER_LOADS:
        if "loaded_at" not in {c.lower() for c in lake.read("bronze", table).columns}:
            raise ValueError(f"the rows of {table} have no arrival time, so their loads cannot be told apart")
    before = _table_counts(lake)
    _remove_from_fact(lake, day)
    for table in present:
        _remove_from_table(lake, *table, day)
    after = _table_counts(lake)
    report = [(*table, rows, rows - after[table]) for table, rows in before.items()]
    return lake.spark.createDataFrame(report, ROLLBACK_SCHEMA)


def busiest_landing_day(sales: DataFrame) -> dt.date | None:
    """The day on which most rows landed, the earliest of several."""
    days = sales.where("loaded_at is not null").groupBy(F.to_date("loaded_at").alias("day")).count()
    busiest = days.orderBy(F.desc("count"), "day").first()
    return busiest and busiest["day"]


def load_rollback(spark: SparkSession, raw_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Refresh a new lake from raw tables, then take one day's load out, by default the largest."""
    lake = Lake(spark, new_work_dir(spark, "rollback"))
    refresh_lake(spark, RawTables(spark, raw_dir), lake, skip_dq=True)
    return roll_back_load(lake, load_date or busiest_landing_day(lake.read("bronze", "sales")))


# -- Reference SQL (DuckDB) -----------------------------------------------------------------

_BUSIEST_DAY = "(SELECT CAST(Loaded_At AS DATE) FROM main.sale_records GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
LOAD_ROLLBACK_SQL = f"""
SELECT layer, table_name, b.row_count AS rows_before, b.row_count - a.row_count AS rows_removed
FROM ({LAKE_REFRESH_RUN_SQL}) b
JOIN (WITH sale_records AS (SELECT * FROM main.sale_records WHERE CAST(Loaded_At AS DATE) <> {_BUSIEST_DAY}),
           warranty_claims AS (SELECT * FROM main.warranty_claims WHERE CAST(Loaded_At AS DATE) <> {_BUSIEST_DAY})
      SELECT * FROM ({LAKE_REFRESH_RUN_SQL})) a USING (layer, table_name)
"""
