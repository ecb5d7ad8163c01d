"""Approximate aggregates against brute-force exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import estimates, retail
from lumenlake.plans.retail import Star


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_sales_per_store_within_bounds(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    got = {r.store_id: (r.distinct_sales, r.rows) for r in estimates.approx_distinct_sales_by_store(spark, raw_dir).collect()}
    sales = retail.silver_sales(spark, raw_dir)
    exact = {
        r.store_id: (r.d, r.n)
        for r in sales.groupBy("store_id").agg(F.count_distinct("sale_id").alias("d"), F.count("*").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for store, (d, n) in exact.items():
        estimate, rows = got[store]
        assert rows == n
        if d < 100:
            assert estimate == d
        else:
            assert abs(estimate - d) <= 0.05 * d


def test_small_hot_and_null_groups_on_hand_built_rows(spark):
    rows = [("ST-1", f"S-{i}") for i in range(5000)] + [("ST-1", "S-1")] * 3 + [(None, "S-x"), (None, "S-x"), ("ST-2", None)]
    df = spark.createDataFrame(rows, "store_id string, sale_id string")
    got = {r.store_id: (r.distinct_sales, r.rows) for r in estimates.approx_distinct_per_group(df, "store_id", "sale_id").collect()}
    assert got[None] == (1, 2) and got["ST-2"] == (0, 1)
    assert got["ST-1"][1] == 5003 and abs(got["ST-1"][0] - 5000) <= 250


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_revenue_quantiles_within_rank_error(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    got = {r.country: r for r in estimates.approx_revenue_quantiles_by_country(spark, raw_dir).collect()}
    star = Star.from_raw(spark, raw_dir)
    priced = star.fact_sales.join(star.dim_store.select("store_key", "country"), "store_key", "left")
    values = {}
    for r in priced.where(F.col("revenue").isNotNull()).select("country", "revenue").collect():
        values.setdefault(r.country, []).append(r.revenue)
    assert got.keys() == values.keys()
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[country]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (country, q, v)


def test_claim_turnaround_quantiles_within_rank_error(spark, odd_dir):
    from lumenlake.plans import audit

    got = {r.repair_status: r for r in audit.claim_turnaround_quantiles(spark, odd_dir).collect()}
    claims = retail.silver_warranty(spark, odd_dir).where(F.col("claim_date").isNotNull())
    first = (
        retail.silver_sales(spark, odd_dir).where(F.col("sale_date").isNotNull())
        .groupBy("sale_id").agg(F.min("sale_date").alias("sale_date"))
    )
    values = {}
    for r in claims.join(first, "sale_id").select("repair_status", F.datediff("claim_date", "sale_date").alias("d")).collect():
        values.setdefault(r.repair_status, []).append(r.d)
    assert got.keys() == values.keys()
    for status, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[status].claims == n
        slack = max(1, math.ceil(n / 10_000))
        for q, v in ((0.5, got[status].p50_days), (0.9, got[status].p90_days)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= slack, (status, q, v)
