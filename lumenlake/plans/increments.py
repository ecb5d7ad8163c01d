"""Incremental merges and backfills of the stored Gold fact.

Both replace only the months of the fact that they change. The new contents of
those months are staged first, together with a note of what they are for. From
then on the change is certain to happen: if a run stops while it replaces
months, the next merge or backfill first publishes what was staged. So neither
ever reads a fact that is half replaced, and each batch is applied once.

Incremental merge (``merge_batch``): a batch of newly landed sales and claims
is added to Bronze and Silver as its own load. Its sales become new fact rows,
with claim flags from every claim known so far, and stored rows whose sale
gains a claim in the batch get ``has_claim = 1``. Rows that the fact already
has from this load, because Gold was refreshed after a stopped merge, are
replaced.

Backfill (``backfill_range``): the fact rows of an inclusive sale-date range
are rebuilt from current Silver tables and replace the stored rows of that
range; rows outside it, and rows with no sale date, stay as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.plans.refresh import (
    BATCH_LOG,
    BATCH_LOG_SCHEMA,
    FACT_PARTITION,
    FULL_LOAD,
    LOAD_PARTITION,
    PENDING,
    PENDING_SCHEMA,
    add_load,
    read_fact,
    read_gold,
    read_silver,
    with_fact_partition,
)
from lumenlake.plans.retail import (
    FACT_COLUMNS,
    Silver,
    build_dim_category,
    build_dim_product,
    build_dim_store,
    build_fact_sales,
)
from lumenlake.sources.lake import Lake

STAGED_MONTHS = "_staged_months"
STORED_COLUMNS = [*FACT_COLUMNS, LOAD_PARTITION]


def sale_months(df: DataFrame) -> set[str | None]:
    """The sale months in ``df``, null for no date; there are never more than the calendar has."""
    return {row[0] for row in with_fact_partition(df.select("sale_date")).select(FACT_PARTITION).distinct().collect()}


def in_months(months: set[str | None]) -> Column:
    named = F.col(FACT_PARTITION).isin(sorted(month for month in months if month))
    return named | F.col(FACT_PARTITION).isNull() if None in months else named


def _stored_months(lake: Lake, months: set[str | None]) -> DataFrame:
    """Fact rows of some months, with their load; only the files of those months are read."""
    return lake.read("gold", "fact_sales").where(in_months(months)).select(*STORED_COLUMNS)


def replace_months(lake: Lake, months: set[str | None], rows: DataFrame, batch_id: str | None) -> None:
    """Make ``rows`` the fact's whole contents for ``months``, then log the batch, if there is one."""
    staged = with_fact_partition(rows).hint("rebalance", FACT_PARTITION)
    lake.write(staged, "gold", STAGED_MONTHS, [FACT_PARTITION])
    pending = lake.spark.createDataFrame([(batch_id, month) for month in months], PENDING_SCHEMA)
    lake.write(pending.coalesce(1), "gold", PENDING)
    finish_pending(lake)


def finish_pending(lake: Lake) -> None:
    """Publish the staged months of a merge or backfill, if one has not been published in full."""
    if not lake.is_complete("gold", PENDING):
        return
    pending = lake.read("gold", PENDING).collect()
    if not pending:
        return
    staged = with_fact_partition(lake.read("gold", STAGED_MONTHS).select(*STORED_COLUMNS))
    lake.publish(staged, "gold", "fact_sales", [FACT_PARTITION])
    emptied = {row["sale_month"] for row in pending} - sale_months(staged)
    if None in emptied and _stored_months(lake, {None}).isEmpty():
        emptied.remove(None)  # there never was such a partition
    for month in emptied:
        lake.clear_partition("gold", "fact_sales", FACT_PARTITION, month)
    batch_id = pending[0]["batch_id"]
    if batch_id is not None:
        entry = lake.spark.createDataFrame([(batch_id, dt.datetime.now())], BATCH_LOG_SCHEMA)
        entry.write.format(lake.fmt).mode("append").save(lake.path("gold", BATCH_LOG))
    lake.write(lake.spark.createDataFrame([], PENDING_SCHEMA), "gold", PENDING)


# -- Incremental merge ------------------------------------------------------------------


def is_applied(lake: Lake, batch_id: str) -> bool:
    if not lake.is_complete("gold", BATCH_LOG):
        return False
    return not lake.read("gold", BATCH_LOG).where(F.col("batch_id") == batch_id).isEmpty()


def merge_batch(lake: Lake, batch_id: str, new_sale_records: DataFrame, new_warranty_claims: DataFrame) -> None:
    """Merge one landed batch into the stored fact; a batch id is applied once."""
    finish_pending(lake)
    if is_applied(lake, batch_id):
        return
    load = f"batch-{batch_id}"
    add_load(lake, load, {"sales": new_sale_records, "warranty": new_warranty_claims})
    new_sales, new_claims = (
        lake.read("silver", table).where(F.col(LOAD_PARTITION) == load) for table in ("sales", "warranty")
    )
    star = read_gold(lake)
    claimed = new_claims.select("sale_id").distinct()
    of_load = F.col(LOAD_PARTITION) == load
    months = sale_months(new_sales) | sale_months(star.fact_sales.join(claimed, "sale_id", "left_semi"))
    months |= sale_months(lake.read("gold", "fact_sales").where(of_load))
    if not months:
        months = {None}  # nothing changes, but the batch is still logged
    stored = _stored_months(lake, months).where(~of_load).join(claimed.withColumn("_claimed", F.lit(1)), "sale_id", "left")
    flagged = stored.withColumn("has_claim", F.coalesce("_claimed", "has_claim")).select(*STORED_COLUMNS)
    new_rows = build_fact_sales(
        new_sales,
        star.dim_product,
        star.dim_store,
        star.dim_category,
        read_silver(lake).warranty,
        star.small,
        keep=(LOAD_PARTITION,),
    )
    replace_months(lake, months, flagged.unionByName(new_rows), batch_id)


# -- Backfill ---------------------------------------------------------------------------------


def backfill_range(lake: Lake, silver: Silver, first: dt.date, last: dt.date) -> None:
    """Replace the stored fact rows with sale dates in [first, last] by a rebuild from ``silver``.

    Sales without a load of their own count as brought by the full ingest;
    ``read_silver(lake, with_loads=True)`` keeps the loads of the lake's own.

    Keys and prices come from the dimensions of ``silver``. Members that the
    stored dimensions lack are added to them, so that every new row finds its
    product and store.
    """
    finish_pending(lake)
    dims = {
        "dim_product": (build_dim_product(silver.products), "product_id"),
        "dim_store": (build_dim_store(silver.stores), "store_id"),
        "dim_category": (build_dim_category(silver.category), "category_id"),
    }
    for name, (dim, key) in dims.items():
        new = dim.join(lake.read("gold", name).select(key), key, "left_anti").select(*dim.columns)
        new.write.format(lake.fmt).mode("append").save(lake.path("gold", name))
    in_range = F.col("sale_date").between(F.lit(first), F.lit(last))
    sales = silver.sales
    if LOAD_PARTITION not in sales.columns:
        sales = sales.withColumn(LOAD_PARTITION, F.lit(FULL_LOAD))
    rebuilt = build_fact_sales(
        sales.where(in_range), *(dim for dim, _ in dims.values()), silver.warranty, keep=(LOAD_PARTITION,)
    )
    months = sale_months(read_fact(lake).where(in_range)) | sale_months(silver.sales.where(in_range))
    if months:
        outside = _stored_months(lake, months).where(~in_range)
        replace_months(lake, months, outside.unionByName(rebuilt), None)
