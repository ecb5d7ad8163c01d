"""Warranty reserves against the claims that came, and launch effects against SQL."""

import datetime as dt

import pytest

from lumenlake.plans import launches, reserves
from lumenlake.plans.retail import Silver
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_launch_effects_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert assert_same(launches.launch_impact(spark, folder), launches.LAUNCH_IMPACT_SQL, folder) > 0


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_reserves_come_near_the_claims_that_came(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reserve = reserves.warranty_reserve(spark, folder).cache()
    assert assert_same(reserve.drop("expected_claims", "expected_cost"), reserves.CLAIMS_THAT_CAME_SQL, folder) > 0
    rows = reserve.collect()
    reserve.unpersist()
    assert all(r.expected_claims >= 0 and r.expected_cost >= 0 for r in rows)
    later, cost = sum(r.later_claims for r in rows), sum(r.later_cost for r in rows)
    if later >= 1000:
        assert abs(sum(r.expected_claims for r in rows) - later) <= later / 10
        assert abs(sum(r.expected_cost for r in rows) - cost) <= cost / 5


def made_up_silver(spark, sales, claims):
    return Silver(
        spark.createDataFrame([("CAT", "Made up")], "category_id string, category_name string"),
        spark.createDataFrame([("P", "Made up", "CAT", None, 1)], "product_id string, product_name string, category_id string, launch_date date, price int"),
        None,
        spark.createDataFrame(sales, "sale_id string, sale_date date, store_id string, product_id string, quantity int, loaded_at timestamp_ntz"),
        spark.createDataFrame(claims, "claim_id string, claim_date date, sale_id string"),
    )


def test_an_even_pattern_is_carried_on_and_no_claims_mean_no_reserve(spark):
    start, landed = dt.date(2024, 1, 1), dt.datetime(2024, 3, 1)
    # Made-up history: one sale a day for 40 days, each claimed 10 days later and settled for 7 after another 5.
    sales = [(f"S-{i}", start + dt.timedelta(i), "ST", "P", 1, landed) for i in range(40)]
    claims = [(f"C-{i}", start + dt.timedelta(i + 10), f"S-{i}") for i in range(40)]
    settled = [(f"C-{i}", 7, True, dt.datetime(2024, 1, 1) + dt.timedelta(i + 15)) for i in range(40)]
    schema = "Claim_ID string, Cost int, Product_Returned boolean, Loaded_At timestamp_ntz"
    settlements = spark.createDataFrame(settled, schema)
    (row,) = reserves.claims_to_come(made_up_silver(spark, sales, claims), settlements).collect()
    assert (row.category_id, row.sales, row.claims_to_date, row.later_claims, row.later_cost) == ("CAT", 40, 30, 10, 70)
    assert round(row.expected_claims, 6) == 10 and round(row.expected_cost, 6) == 70
    (row,) = reserves.claims_to_come(made_up_silver(spark, sales, []), settlements).collect()
    assert tuple(row) == ("CAT", 40, 0, 0.0, 0, 0.0, 0)
    assert reserves.claims_to_come(made_up_silver(spark, [], claims), settlements).count() == 0
