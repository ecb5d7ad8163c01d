"""Silver cleaning, dimensions and the fact against reference SQL."""

import pytest

from lumenlake.plans import retail
from tests.oracle import assert_same

CASES = [
    ("silver_category", retail.SILVER_CATEGORY_SQL),
    ("silver_products", retail.SILVER_PRODUCTS_SQL),
    ("silver_stores", retail.SILVER_STORES_SQL),
    ("silver_sales", retail.SILVER_SALES_SQL),
    ("silver_warranty", retail.SILVER_WARRANTY_SQL),
    ("dim_category", retail.DIM_CATEGORY_SQL),
    ("dim_product", retail.DIM_PRODUCT_SQL),
    ("dim_store", retail.DIM_STORE_SQL),
    ("fact_sales", retail.FACT_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf_dir, name, sql):
    df = getattr(retail, name)(spark, sf_dir)
    assert assert_same(df, sql, sf_dir) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    df = getattr(retail, name)(spark, odd_dir)
    assert_same(df, sql, odd_dir)
