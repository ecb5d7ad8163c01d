"""Controls on sales, claims and deliveries against reference SQL."""

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import controls
from tests.oracle import assert_same

CASES = [
    ("revenue_restatement", controls.REVENUE_RESTATEMENT_SQL),
    ("warranty_cost_by_category", controls.WARRANTY_COST_BY_CATEGORY_SQL),
    ("store_claim_rate_outliers", controls.STORE_CLAIM_RATE_OUTLIERS_SQL),
    ("landing_volume_watch", controls.LANDING_VOLUME_WATCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_control_matches_sql(spark, request, folder, name, sql):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(controls, name)(spark, folder), sql, folder)


def test_restated_rows_count_every_sale_once(spark, sf_dir):
    rows = controls.revenue_restatement(spark, sf_dir).agg(F.sum("restated_rows")).first()[0]
    assert rows == controls.Silver.from_raw(spark, sf_dir).sales.select("sale_id").distinct().count()
