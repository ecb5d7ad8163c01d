"""Layer refreshes: counts, equality with the in-memory plans, reruns and restarts."""

import os

import pytest

from lumenlake.plans import refresh
from lumenlake.plans.retail import Silver, Star
from lumenlake.sources.lake import IncompleteTableError, Lake
from lumenlake.sources.raw import RawTables


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_run_matches_plans_and_reports_fourteen_tables(spark, small_dir, work_dir):
    lake = Lake(spark, work_dir)
    result = refresh.refresh_lake(spark, RawTables(spark, small_dir), lake)
    rows = {(r.layer, r.table_name): r.row_count for r in result.report.collect()}
    assert len(rows) == 14
    star = Star.from_raw(spark, small_dir)
    _same_rows(refresh.read_fact(lake), star.fact_sales)
    for name in ("dim_category", "dim_product", "dim_store"):
        _same_rows(lake.read("gold", name), star.tables()[name])
        assert rows[("gold", name)] == star.tables()[name].count()
    silver = Silver.from_raw(spark, small_dir)
    for name, df in silver.tables().items():
        assert rows[("silver", name)] == df.count()
    assert result.gate is not None and result.gate.verdict in ("PASS", "FAIL")
    assert result.gate.report.count() == 22


def test_rerun_leaves_identical_tables(spark, small_dir, work_dir):
    lake = Lake(spark, work_dir)
    raw = RawTables(spark, small_dir)
    refresh.refresh_lake(spark, raw, lake, skip_dq=True)
    first = refresh.read_fact(lake).collect()
    refresh.refresh_lake(spark, raw, lake, skip_dq=True)
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, refresh.read_fact(lake).collect()), key=repr)


def test_missing_input_is_skipped_and_silver_refuses_to_start(spark, small_dir, work_dir):
    raw_dir = os.path.join(work_dir, "raw")
    os.makedirs(raw_dir)
    for name in ("categories", "products", "stores", "sale_records"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(raw_dir, f"{name}.parquet"))
    lake = Lake(spark, os.path.join(work_dir, "lake"))
    report = dict((t, s) for t, s, _ in refresh.ingest_bronze(RawTables(spark, raw_dir), lake))
    assert report["warranty"] == "skipped" and report["sales"] == "written"
    with pytest.raises(IncompleteTableError):
        refresh.refresh_silver(lake)
    assert not lake.is_complete("silver", "category")


def test_half_written_table_is_not_read(spark, small_dir, work_dir):
    lake = Lake(spark, work_dir)
    refresh.ingest_bronze(RawTables(spark, small_dir), lake)
    os.remove(os.path.join(lake.path("bronze", "sales"), "_SUCCESS"))
    with pytest.raises(IncompleteTableError):
        refresh.refresh_silver(lake)


def test_gold_fails_before_fact_on_repeated_key(spark, small_dir, work_dir):
    dims = {"dim_store": Star.from_raw(spark, small_dir).dim_store}
    dims["dim_store"] = dims["dim_store"].unionByName(dims["dim_store"].limit(1))
    with pytest.raises(refresh.DuplicateSurrogateKeyError):
        refresh.check_unique_keys(dims)


def test_uri_roundtrip_keeps_rows_and_types(spark, small_dir, work_dir):
    back = refresh.lake_uri_roundtrip(spark, small_dir, root=f"file://{work_dir}", prefix="p")
    raw = RawTables(spark, small_dir).sale_records()
    assert back.dtypes == raw.dtypes
    _same_rows(back, raw)
    again = refresh.lake_uri_roundtrip(spark, small_dir, root=f"file://{work_dir}", prefix="p")
    assert again.count() == raw.count()
    assert os.path.isdir(os.path.join(work_dir, "p", "bronze", "sales"))


@pytest.mark.parametrize(
    "name,sql",
    [
        ("bronze_ingest", refresh.BRONZE_INGEST_SQL),
        ("silver_refresh", refresh.SILVER_REFRESH_SQL),
        ("gold_refresh", refresh.GOLD_REFRESH_SQL),
        ("lake_refresh_run", refresh.LAKE_REFRESH_RUN_SQL),
        ("lake_uri_roundtrip", refresh.LAKE_URI_ROUNDTRIP_SQL),
    ],
)
def test_lake_jobs_match_sql(spark, odd_dir, name, sql):
    from tests.oracle import assert_same

    assert assert_same(getattr(refresh, name)(spark, odd_dir), sql, odd_dir) > 0
