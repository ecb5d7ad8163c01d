"""Audit queries against reference SQL."""

import re

import pytest

from lumenlake.operators import dedupe
from lumenlake.operators.dedupe import conflicting_versions
from lumenlake.plans import audit
from tests.oracle import assert_same

CASES = [
    ("silver_rejects", audit.SILVER_REJECTS_SQL),
    ("duplicate_sale_rows", audit.DUPLICATE_SALE_ROWS_SQL),
    ("conflicting_sale_ids", audit.CONFLICTING_SALE_IDS_SQL),
    ("unparsed_sale_dates", audit.UNPARSED_SALE_DATES_SQL),
    ("late_sales", audit.LATE_SALES_SQL),
    ("table_freshness", audit.TABLE_FRESHNESS_SQL),
    ("claims_per_sale", audit.CLAIMS_PER_SALE_SQL),
    ("orphan_claims", audit.ORPHAN_CLAIMS_SQL),
    ("claims_before_sale", audit.CLAIMS_BEFORE_SALE_SQL),
    ("product_name_collisions", audit.PRODUCT_NAME_COLLISIONS_SQL),
    ("store_twins", audit.STORE_TWINS_SQL),
    ("products_unknown_category", audit.PRODUCTS_UNKNOWN_CATEGORY_SQL),
    ("conflicting_dimension_keys", audit.CONFLICTING_DIMENSION_KEYS_SQL),
    ("claim_turnaround_by_status", audit.CLAIM_TURNAROUND_BY_STATUS_SQL),
    ("late_arrival_by_store", audit.LATE_ARRIVAL_BY_STORE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert assert_same(getattr(audit, name)(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(audit, name)(spark, sf_dir), sql, sf_dir)


def test_rejects_plus_kept_give_raw_count(spark, sf_dir):
    from lumenlake.plans import retail
    from lumenlake.sources.raw import RawTables

    raw = RawTables(spark, sf_dir)
    rejects = audit.silver_rejects(spark, sf_dir)
    assert rejects.where("source = 'sales'").count() + retail.silver_sales(spark, sf_dir).count() == raw.sale_records().count()
    assert rejects.where("source = 'warranty'").count() + retail.silver_warranty(spark, sf_dir).count() == raw.warranty_claims().count()


def test_versions_move_only_rows_of_repeated_ids(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1), (None, 1), (None, 2), ("d", None), ("d", 0)]
    found = conflicting_versions(spark.createDataFrame(rows, "id string, value int"), "id")
    assert {tuple(r) for r in found.collect()} == {("a", 1, 2, 2), ("a", 2, 1, 2), ("d", None, 1, 2), ("d", 0, 1, 2)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_orphans_reduce_sales_to_claimed_ones_before_grouping(spark, small_dir):
    plan = audit.orphan_claims(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")


def test_turnaround_groups_only_sales_with_a_claim(spark, small_dir):
    plan = audit.claim_turnaround_quantiles(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_turnaround_counts_repeated_sales_once_from_their_earliest_date(spark):
    claims = spark.sql("select * from values ('s', date'2024-01-09', 'Done'), ('s', null, 'Done'), ('x', date'2024-01-09', 'Done') t(sale_id, claim_date, repair_status)")
    sales = spark.sql("select * from values ('s', date'2024-01-05'), ('s', date'2024-01-02'), ('s', null), ('y', date'2024-01-01') t(sale_id, sale_date)")
    assert [tuple(row) for row in audit.claim_turnaround(claims, sales).collect()] == [("Done", 1, 7.0, 7, 7)]


def test_turnaround_by_status_groups_only_sales_with_a_claim(spark, small_dir):
    plan = audit.claim_turnaround_by_status(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_turnaround_parses_each_sale_date_once(spark, small_dir):
    plan = audit.claim_turnaround_by_status(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(Sale_Date") == 1


def test_repeated_rows_are_counted_in_more_parts_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "PART_BYTES", 1_000)
    rows = spark.range(1_000).selectExpr("nullif(id % 999, 5) as a", "'x' as b")
    found = dedupe.repeated_rows(rows)
    assert [tuple(row) for row in found.collect()] == [(0, "x", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    parts = int(re.search(r"RepartitionByExpression .*, (\d+)", plan)[1])
    assert parts > 8
