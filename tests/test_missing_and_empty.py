"""Layers whose tables are empty or missing."""

from __future__ import annotations

import os

import pytest

from lumenlake.plans import audit, profiling, refresh
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import BRONZE_TO_RAW, RawTables


def copy_tables(spark, source, folder, empty=(), missing=()):
    for name in BRONZE_TO_RAW.values():
        if name not in missing:
            table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
            (table.limit(0) if name in empty else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "empty", [("warranty_claims",), ("sale_records",), tuple(BRONZE_TO_RAW.values())], ids=["claims", "sales", "all"]
)
def test_refresh_runs_with_empty_tables(spark, small_dir, work_dir, empty):
    raw = copy_tables(spark, small_dir, f"{work_dir}/raw", empty=empty)
    lake = Lake(spark, f"{work_dir}/lake")
    refresh.refresh_lake(spark, RawTables(spark, raw), lake)
    sales = refresh.read_gold(lake).tables()["fact_sales"].count()
    assert (sales == 0) == ("sale_records" in empty)


def test_freshness_of_empty_tables(spark, small_dir, work_dir):
    raw = copy_tables(spark, small_dir, f"{work_dir}/raw", empty=("sale_records", "warranty_claims"))
    rows = audit.table_freshness(spark, raw).collect()
    assert [(r["rows"], r["newest_loaded_at"], r["lag_hours"]) for r in rows] == [(0, None, None)] * 2


def test_profiles_without_one_table(spark, small_dir, work_dir):
    raw = copy_tables(spark, small_dir, f"{work_dir}/raw", missing=("warranty_claims",))
    silver = profiling.profile_silver(spark, raw).collect()
    assert {r["table_name"] for r in silver if r["metric"] == "error"} == {"warranty"}
    assert {r["table_name"] for r in silver if r["metric"] == "row_count"} == {"category", "products", "stores", "sales"}
    gold = profiling.profile_gold(spark, raw).collect()
    assert {r["table_name"] for r in gold if r["metric"] == "error"} == {"fact_sales"}
    assert {r["table_name"] for r in gold if r["metric"] == "row_count"} == {"dim_category", "dim_product", "dim_store"}
