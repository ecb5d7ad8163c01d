"""Layer profiles against reference SQL, and the error row for an unreadable table."""

from pathlib import Path

import pytest

from lumenlake.plans import previews, profiling
from lumenlake.sources.raw import RawTables
from tests.oracle import assert_same

CASES = [
    ("profile_bronze", profiling.PROFILE_BRONZE_SQL),
    ("profile_silver", profiling.PROFILE_SILVER_SQL),
    ("profile_gold", profiling.PROFILE_GOLD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, odd_dir, name, sql):
    assert assert_same(getattr(profiling, name)(spark, odd_dir), sql, odd_dir) > 0


def test_unreadable_table_gives_error_row_and_others_still_profiled(spark, sf_dir, work_dir):
    loaders = RawTables(spark, sf_dir).bronze_loaders()
    loaders["sales"] = lambda: spark.read.parquet(f"{work_dir}/no_such_table")
    rows = profiling.profile_bronze_tables(spark, loaders).collect()
    sales = [r for r in rows if r.table_name == "sales"]
    assert len(sales) == 1 and sales[0].metric == "error" and sales[0].column_name == "*"
    assert {r.table_name for r in rows} == {"category", "products", "stores", "sales", "warranty"}


def test_one_damaged_file_gives_one_error_row(spark, sf_dir, work_dir):
    raw = RawTables(spark, sf_dir)
    raw.sale_records().repartition(4).write.parquet(f"{work_dir}/sales")
    damaged = sorted(Path(f"{work_dir}/sales").glob("part-*"))[-1]
    data = bytearray(damaged.read_bytes())
    data[4 : len(data) // 2] = bytes(len(data) // 2 - 4)  # made up: the first half of the values is overwritten
    damaged.write_bytes(data)
    (damaged.parent / f".{damaged.name}.crc").unlink()
    loaders = raw.bronze_loaders() | {"sales": lambda: spark.read.parquet(f"{work_dir}/sales")}
    rows = profiling.profile_bronze_tables(spark, loaders).collect()
    assert [r.metric for r in rows if r.table_name == "sales"] == ["error"]
    assert {r.table_name for r in rows if r.metric == "row_count"} == {"category", "products", "stores", "warranty"}


def test_preview_matches_sql(spark, odd_dir):
    assert assert_same(previews.preview_rows(spark, odd_dir), previews.PREVIEW_ROWS_SQL, odd_dir) == 3


def test_preview_cuts_characters_not_bytes(spark):
    # Made-up product names for the test: one long non-ASCII name.
    df = spark.createDataFrame([("P-2", "Zubehör " * 10, None), ("P-1", "short", 3)], "product_id string, product_name string, price int")
    rows = previews.preview(df, "product_id", n=5, width=12).collect()
    assert [r.product_id for r in rows] == ["P-1", "P-2"]
    assert rows[1].product_name == ("Zubehör " * 10)[:12] and rows[1].price is None and rows[0].price == "3"
