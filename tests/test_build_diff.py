"""Comparing builds: surplus copies per table, changed ids, and rows kept for review."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import build_diff, refresh
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RawTables


def test_surplus_copies_nulls_and_new_columns(spark):
    schema = "id string, value int"
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3), (None, 4)], schema)
    new = spark.createDataFrame([("a", 1), ("b", None), ("c", 5), ("c", 5), (None, 4)], schema)
    found = {tuple(r) for r in build_diff.row_differences(old, new).collect()}
    assert found == {("a", 1, 0, 1), ("c", 3, 0, 1), ("c", 5, 2, 0)}
    assert build_diff.row_differences(old, old).count() == 0
    wider = old.selectExpr("*", "if(id = 'c', 'x', null) as note")
    assert {tuple(r) for r in build_diff.row_differences(old, wider).collect()} == {("c", 3, None, 0, 1), ("c", 3, "x", 1, 0)}


def test_a_lake_compared_with_itself_and_with_a_changed_product(spark, small_dir, work_dir):
    raw, (old, new) = RawTables(spark, small_dir), (Lake(spark, f"{work_dir}/{name}") for name in ("old", "new"))
    refresh.refresh_lake(spark, raw, old, skip_dq=True)
    same = build_diff.compare_builds(old, old, Lake(spark, f"{work_dir}/none")).collect()
    assert len(same) == 14 and all(r.added_rows == r.removed_rows == r.changed_ids == 0 and r.old_rows == r.new_rows > 0 for r in same)
    with pytest.raises(ValueError):
        build_diff.compare_builds(old, new, old)

    sold = refresh.read_fact(old).where("price > 0").groupBy("product_key").count().orderBy("count").first()
    product = refresh.read_gold(old).dim_product.where(f"product_key = {sold['product_key']}").first()["product_id"]
    for table in ("category", "stores", "sales", "warranty"):
        new.write(old.read("bronze", table), "bronze", table)
    price = f"if(Product_ID = '{product}', Price + 1, Price) as Price"
    new.write(old.read("bronze", "products").selectExpr("Product_ID", "Product_Name", "Category_ID", "Launch_Date", price), "bronze", "products")
    refresh.refresh_silver(new)
    refresh.refresh_gold(new)
    review = Lake(spark, f"{work_dir}/review")
    found = {r.table_name: r for r in build_diff.compare_builds(old, new, review).collect() if r.added_rows or r.removed_rows}
    assert set(found) == {"products", "dim_product", "fact_sales"}
    assert found["dim_product"].added_rows == found["dim_product"].removed_rows == found["dim_product"].changed_ids == 1
    assert found["fact_sales"].added_rows == found["fact_sales"].removed_rows == sold["count"]
    kept = review.read("gold", "fact_sales").collect()
    assert {r.product_id for r in kept} == {product} and sum(r[build_diff.ADDED] for r in kept) == sold["count"]


def test_only_groups_that_differ_are_compared(spark):
    schema = "sale_id string, sale_date date, product_id string, store_id string"
    day = dt.date(2024, 5, 1)
    same = [(f"s{i}", day, "P1", None) for i in range(50)] * 2
    old = spark.createDataFrame([*same, ("a", day, "P2", None), ("b", day, "P2", "x"), ("c", None, None, None)], schema)
    new = spark.createDataFrame([*same, ("a", day, "P2", None), ("b", day, "P2", None), ("c", None, None, None)], schema)
    sides = old.withColumn(build_diff.ADDED, F.lit(-1)).union(new.withColumn(build_diff.ADDED, F.lit(1)))
    assert sorted(r.sale_id for r in build_diff.in_differing_groups(sides).collect()) == ["a", "a", "b", "b"]
    assert {tuple(r)[:4] for r in build_diff.row_differences(old, new).collect()} == {("b", day, "P2", "x"), ("b", day, "P2", None)}
    twice = new.union(new.where("sale_id = 's7'"))
    assert [tuple(r) for r in build_diff.row_differences(new, twice).collect()] == [("s7", day, "P1", None, 2, 0)]
