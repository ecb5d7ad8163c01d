"""Incremental merges and backfills equal a full rebuild, and repeat safely."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import increments, refresh
from lumenlake.plans.retail import Silver, Star
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RawTables

FIRST, LAST = dt.date(2022, 3, 5), dt.date(2022, 6, 20)
IN_RANGE = f"sale_date between '{FIRST}' and '{LAST}'"
IN_MAY = "sale_date between '2022-05-01' and '2022-05-31'"


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Stopped(Exception):
    pass


def _stop(*_):
    raise Stopped


@pytest.fixture()
def half_lake(spark, small_dir, work_dir):
    """A lake of the rows that landed before the median arrival, and the batch of all later ones."""
    raw = RawTables(spark, small_dir)
    tables = {"sales": raw.sale_records(), "warranty": raw.warranty_claims()}
    cutoff = tables["sales"].select(F.percentile_approx("Loaded_At", 0.5)).first()[0]
    lake = Lake(spark, work_dir)
    for name, df in {"category": raw.categories(), "products": raw.products(), "stores": raw.stores()}.items():
        lake.write(df, "bronze", name)
    for name, df in tables.items():
        lake.write(df.where(F.col("Loaded_At") < cutoff), "bronze", name)
    refresh.refresh_silver(lake)
    refresh.refresh_gold(lake)
    return lake, [df.where(F.col("Loaded_At") >= cutoff) for df in tables.values()]


@pytest.fixture()
def full_lake(spark, small_dir, work_dir):
    lake = Lake(spark, work_dir)
    refresh.refresh_lake(spark, RawTables(spark, small_dir), lake, skip_dq=True)
    return lake


def test_merge_survives_repeats_and_reruns_of_the_layers(spark, small_dir, half_lake):
    lake, batch = half_lake
    full = Star.from_raw(spark, small_dir).fact_sales
    increments.merge_batch(lake, "b1", *batch)
    _same_rows(refresh.read_fact(lake), full)
    increments.merge_batch(lake, "b1", *batch)
    _same_rows(refresh.read_fact(lake), full)
    refresh.refresh_silver(lake)
    refresh.refresh_gold(lake)
    increments.merge_batch(lake, "b1", *batch)
    _same_rows(refresh.read_fact(lake), full)
    raw = RawTables(spark, small_dir)
    kept, rejects = refresh.read_silver(lake), refresh.read_appended_silver(lake, "rejects")
    rows = kept.sales.count() + kept.warranty.count() + rejects.count()
    assert rows == raw.sale_records().count() + raw.warranty_claims().count()


def test_a_full_ingest_replaces_merged_batches(spark, small_dir, half_lake):
    lake, batch = half_lake
    increments.merge_batch(lake, "b1", *batch)
    refresh.refresh_lake(spark, RawTables(spark, small_dir), lake, skip_dq=True)
    _same_rows(refresh.read_fact(lake), Star.from_raw(spark, small_dir).fact_sales)
    assert not increments.is_applied(lake, "b1")


@pytest.mark.parametrize("step", ["load", "stage", "replace", "log"])
def test_merge_goes_on_after_a_stop(spark, small_dir, half_lake, monkeypatch, step):
    lake, batch = half_lake
    publish = Lake.publish

    def publish_until_gold(self, df, layer, *rest):
        if layer != "gold" or step == "log":
            publish(self, df, layer, *rest)
        if layer == "gold":
            raise Stopped

    with monkeypatch.context() as patch:
        if step == "load":
            patch.setattr(increments, "add_load", _stop)
        elif step == "stage":
            patch.setattr(increments, "replace_months", _stop)
        else:
            patch.setattr(Lake, "publish", publish_until_gold)
        with pytest.raises(Stopped):
            increments.merge_batch(lake, "b2", *batch)
    increments.merge_batch(lake, "b2", *batch)
    _same_rows(refresh.read_fact(lake), Star.from_raw(spark, small_dir).fact_sales)
    full, silver = Silver.from_raw(spark, small_dir), refresh.read_silver(lake)
    _same_rows(silver.sales.select(*full.sales.columns), full.sales)


@pytest.mark.parametrize("between", ["gold", "backfill"])
def test_a_landed_batch_that_the_fact_already_has_is_merged_once(spark, small_dir, half_lake, monkeypatch, between):
    lake, batch = half_lake
    with monkeypatch.context() as patch:
        patch.setattr(increments, "replace_months", _stop)
        with pytest.raises(Stopped):
            increments.merge_batch(lake, "b3", *batch)
    if between == "gold":
        refresh.refresh_gold(lake)
    else:
        increments.backfill_range(lake, refresh.read_silver(lake, with_loads=True), FIRST, LAST)
    for _ in range(2):
        increments.merge_batch(lake, "b3", *batch)
        _same_rows(refresh.read_fact(lake), Star.from_raw(spark, small_dir).fact_sales)


def test_claims_alone_can_be_merged(spark, half_lake):
    lake, (sales, claims) = half_lake
    before = refresh.read_fact(lake)
    rows = before.count()
    unknown = claims.limit(1).withColumn("Sale_ID", F.lit("S-unknown"))  # made up: no sale has this id
    increments.merge_batch(lake, "claims", sales.limit(0), unknown)
    assert refresh.read_fact(lake).count() == rows and increments.is_applied(lake, "claims")


def test_backfill_replaces_only_the_range(spark, small_dir, full_lake):
    # Made up: one price changes, one product is new, and all sales of May 2022 are withdrawn.
    current = Silver.from_raw(spark, small_dir)
    sold = current.sales.where(IN_RANGE).groupBy("product_id").count().orderBy(F.desc("count"), "product_id").first()[0]
    current.products = current.products.withColumn("price", F.when(F.col("product_id") == sold, 7).otherwise(F.col("price")))
    new = current.products.where(F.col("product_id") == sold).withColumn("product_id", F.lit("P-new"))
    current.products = current.products.unionByName(new)
    added = current.sales.where("sale_date between '2022-04-01' and '2022-04-30'").limit(1).withColumn("product_id", F.lit("P-new"))
    current.sales = current.sales.where(f"not ({IN_MAY}) or sale_date is null").unionByName(added)
    increments.backfill_range(full_lake, current, FIRST, LAST)
    after = refresh.read_fact(full_lake)
    _same_rows(after.where(IN_RANGE), Star.from_silver(current).fact_sales.where(IN_RANGE))
    outside = f"not ({IN_RANGE}) or sale_date is null"
    _same_rows(after.where(outside), Star.from_raw(spark, small_dir).fact_sales.where(outside))
    assert after.where(IN_MAY).count() == 0
    assert full_lake.read("gold", "dim_product").where("product_id = 'P-new'").count() == 1


def test_backfill_goes_on_after_a_stop(spark, small_dir, full_lake, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Lake, "publish", _stop)
        with pytest.raises(Stopped):
            increments.backfill_range(full_lake, Silver.from_raw(spark, small_dir), FIRST, LAST)
    # As if the stop had come while months were being replaced: one of them has no rows left.
    full_lake.clear_partition("gold", "fact_sales", refresh.FACT_PARTITION, "2022-03")
    increments.backfill_range(full_lake, Silver.from_raw(spark, small_dir), FIRST, LAST)
    _same_rows(refresh.read_fact(full_lake), Star.from_raw(spark, small_dir).fact_sales)
