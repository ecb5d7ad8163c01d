"""Demand forecasts against last year's units, and survival curves against SQL and plain Python."""

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import outlook
from lumenlake.plans.retail import Silver, Star
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_forecasts_beat_last_years_units(spark, request, folder):
    star = Star.from_raw(spark, request.getfixturevalue(folder))
    rows = outlook.demand_forecast(star).collect()
    assert all(r.forecast_units >= 0 for r in rows)
    tested = [r for r in rows if r.units is not None]
    first = min(r.month for r in rows)
    assert len(tested) == len(rows) / 2 and {r.month for r in tested} == {first.replace(month=m) for m in range(1, 13)}
    monthly = {(r.category_id, r.month): r.units for r in outlook.monthly_units(star).collect()}
    assert {r.category_id for r in rows} == {c for c, month in monthly if month < first}
    assert all(r.units == monthly.get((r.category_id, r.month), 0) for r in tested)
    last_year = sum(abs(r.units - monthly.get((r.category_id, r.month.replace(year=r.month.year - 1)), 0)) for r in tested)
    assert sum(abs(r.units - r.forecast_units) for r in tested) < last_year


def made_up_months(spark, rows):
    return spark.createDataFrame(rows, "category_id string, month date, units bigint")


def test_forecast_of_even_sales_and_of_short_histories(spark):
    months = [dt.date(y, m, 1) for y in (2022, 2023) for m in range(1, 13)]
    # Made-up sales: units double each year and peak in December; one bulk order must not matter.
    rows = [("A", d, (2 if d.year == 2023 else 1) * (30 if d.month == 12 else 10)) for d in months]
    found = {r.month: r.forecast_units for r in outlook.forecast_year(made_up_months(spark, rows), dt.date(2024, 1, 1), 2).collect()}
    assert {d: round(u, 6) for d, u in found.items()} == {d.replace(year=2024): 120 if d.month == 12 else 40 for d in months[12:]}
    one = outlook.forecast_year(made_up_months(spark, [("A", dt.date(2023, 12, 1), 24)]), dt.date(2024, 1, 1), 1).collect()
    assert len(one) == 12 and all(r.forecast_units is not None for r in one)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_survival_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert assert_same(outlook.claim_survival_by_product(spark, folder), outlook.CLAIM_SURVIVAL_BY_PRODUCT_SQL, folder) > 0


def test_survival_equals_a_plain_curve(spark):
    start, as_of = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    # Made-up sales (day sold) and claims (day claimed); the last claims lie before the sale and after the last day.
    sold = {"S-1": 0, "S-2": 0, "S-3": 5, "S-4": 20, "S-5": 25, "S-6": 3}
    claims = [("S-1", 4), ("S-1", 9), ("S-2", 20), ("S-3", 9), ("S-4", 2), ("S-5", 40), ("unknown", 7)]
    arrived = dt.datetime(2024, 1, 31, 12)
    sales = [(s, start + dt.timedelta(d), "ST", "P", 1, arrived) for s, d in sold.items()]
    sales += [*sales[:2], ("S-7", None, "ST", "P", 1, arrived), ("S-8", start, "ST", None, 1, arrived)]
    silver = Silver(
        None,
        None,
        None,
        spark.createDataFrame(sales, "sale_id string, sale_date date, store_id string, product_id string, quantity int, loaded_at timestamp_ntz"),
        spark.createDataFrame([("C", start + dt.timedelta(d), s) for s, d in claims * 2], "claim_id string, claim_date date, sale_id string"),
    )
    watched = []
    for sale, day in sold.items():
        first = min((d - day for s, d in claims if s == sale and day <= d <= 30), default=None)
        watched.append((30 - day, False) if first is None else (first, True))
    expected, share = [], Fraction(1)
    for day in sorted({d for d, claimed in watched if claimed}):
        at_risk, first = sum(d >= day for d, _ in watched), watched.count((day, True))
        share *= 1 - Fraction(first, at_risk)
        expected.append(("P", day, at_risk, first, round(float(share), 12)))
    for given in (None, as_of):
        found = outlook.claim_survival(silver, given).orderBy("day").collect()
        assert [(*r[:4], round(r.unclaimed_share, 12)) for r in found] == expected
    assert outlook.claim_survival(silver, start).where(F.col("day") > 0).count() == 0
