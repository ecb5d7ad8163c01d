"""KPI queries against reference SQL, and the laws that tie them together."""

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import kpi
from lumenlake.plans.retail import Star
from tests.oracle import assert_same

CASES = [
    ("kpi_total_revenue", kpi.KPI_TOTAL_REVENUE_SQL),
    ("kpi_sales_by_country", kpi.KPI_SALES_BY_COUNTRY_SQL),
    ("kpi_sales_by_category", kpi.KPI_SALES_BY_CATEGORY_SQL),
    ("kpi_country_category", kpi.KPI_COUNTRY_CATEGORY_SQL),
    ("kpi_sales_by_store", kpi.KPI_SALES_BY_STORE_SQL),
    ("kpi_monthly_revenue", kpi.KPI_MONTHLY_REVENUE_SQL),
    ("kpi_monthly_category_growth", kpi.KPI_MONTHLY_CATEGORY_GROWTH_SQL),
    ("kpi_claim_rate_by_category", kpi.KPI_CLAIM_RATE_BY_CATEGORY_SQL),
    ("kpi_claim_rate_by_product", kpi.KPI_CLAIM_RATE_BY_PRODUCT_SQL),
    ("kpi_top_products", kpi.KPI_TOP_PRODUCTS_SQL),
    ("kpi_top_stores_per_country", kpi.KPI_TOP_STORES_PER_COUNTRY_SQL),
    ("kpi_store_revenue_yoy", kpi.KPI_STORE_REVENUE_YOY_SQL),
    ("kpi_weekday_revenue_by_country", kpi.KPI_WEEKDAY_REVENUE_BY_COUNTRY_SQL),
    ("kpi_category_mix_by_country", kpi.KPI_CATEGORY_MIX_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_kpi_matches_sql(spark, sf_dir, name, sql):
    assert assert_same(getattr(kpi, name)(spark, sf_dir), sql, sf_dir) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_kpi_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(kpi, name)(spark, odd_dir), sql, odd_dir)


def test_groupings_add_up_to_total(spark, sf_dir):
    star = Star.from_raw(spark, sf_dir)
    total = kpi.total_revenue(star).first()
    cols = ["revenue", "units", "sale_rows", "claimed_rows"]
    for grouped in (kpi.sales_by_country(star), kpi.sales_by_category(star), kpi.country_category(star)):
        row = grouped.agg(*[F.sum(c).alias(c) for c in cols]).first()
        assert [row[c] for c in cols] == [total[c] for c in cols]


def test_top_products_plan_limits_before_exchange(spark, sf_dir):
    plan = kpi.top_products(Star.from_raw(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


def test_gold_sql_runs_over_views(spark, sf_dir):
    rows = kpi.gold_sql(spark, sf_dir, "SELECT count(*) AS n FROM fact_sales").first()
    assert rows["n"] == Star.from_raw(spark, sf_dir).fact_sales.count()
