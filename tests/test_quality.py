"""Quality rules, suites and the gate against reference SQL and hand-built rows."""

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import quality
from lumenlake.plans.retail import Silver, Star
from tests.oracle import assert_same

CASES = [
    ("dq_not_empty", quality.DQ_NOT_EMPTY_SQL),
    ("dq_not_null", quality.DQ_NOT_NULL_SQL),
    ("dq_min_value", quality.DQ_MIN_VALUE_SQL),
    ("dq_non_negative", quality.DQ_NON_NEGATIVE_SQL),
    ("dq_accepted_values", quality.DQ_ACCEPTED_VALUES_SQL),
    ("dq_referential", quality.DQ_REFERENTIAL_SQL),
    ("dq_silver_suite", quality.DQ_SILVER_SUITE_SQL),
    ("dq_gold_suite", quality.DQ_GOLD_SUITE_SQL),
    ("dq_raw_suite", quality.DQ_RAW_SUITE_SQL),
    ("dq_gate", quality.DQ_GATE_SQL),
    ("orphan_rows", quality.ORPHAN_ROWS_SQL),
    ("dq_violating_rows", quality.DQ_VIOLATING_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rules_match_sql(spark, odd_dir, name, sql):
    assert assert_same(getattr(quality, name)(spark, odd_dir), sql, odd_dir) > 0


def test_suites_have_eleven_rules(spark, sf_dir):
    assert quality.dq_silver_suite(spark, sf_dir).count() == 11
    assert quality.dq_gold_suite(spark, sf_dir).count() == 11
    assert quality.dq_gate(spark, sf_dir).count() == 22


def test_referential_equals_null_keys_when_built_together(spark, sf_dir):
    rows = {(r.rule, r.column_name): r.violations for r in quality.dq_gold_suite(spark, sf_dir).collect()}
    for key in ("store_key", "product_key", "category_key"):
        assert rows[("referential", key)] == rows[("not_null", key)]


def test_violating_rows_agree_with_counts(spark, sf_dir):
    silver, star = Silver.from_raw(spark, sf_dir), Star.from_raw(spark, sf_dir)
    counts = {
        (r.layer, r.table_name, r.rule, r.column_name): r.violations
        for r in quality.run_gate(silver, star).report.collect()
        if r.rule != "not_empty"
    }
    traced = {
        (r.layer, r.table_name, r.rule, r.column_name): r["count"]
        for r in quality.violating_rows(silver, star).groupBy("layer", "table_name", "rule", "column_name").count().collect()
    }
    assert {k: v for k, v in counts.items() if v} == traced


def test_gate_fails_only_when_asked(spark, sf_dir):
    silver, star = Silver.from_raw(spark, sf_dir), Star.from_raw(spark, sf_dir)
    result = quality.run_gate(silver, star, "gold")
    assert result.verdict == "FAIL" and result.failed_rules
    with pytest.raises(quality.QualityGateError):
        quality.run_gate(silver, star, "gold", fail_on_error=True)


def _empty_like(df):
    return df.where(F.lit(False))


def test_empty_tables_fail_only_not_empty(spark, sf_dir):
    silver = Silver.from_raw(spark, sf_dir)
    empty = Silver(*[_empty_like(df) for df in (silver.category, silver.products, silver.stores, silver.sales, silver.warranty)])
    star = Star.from_silver(empty)
    rows = quality.run_gate(empty, star).report.collect()
    failed = {(r.table_name, r.rule) for r in rows if not r.passed}
    assert failed == {(t, "not_empty") for t in ("category", "products", "sales", "stores", "warranty", "fact_sales")}


def test_null_policies_on_hand_built_rows(spark):
    fact = spark.createDataFrame(
        [("s1", -5, 2), ("s2", None, None), ("s3", 0, 1), ("s4", 10, 0)],
        "sale_id string, revenue bigint, has_claim int",
    )
    rows = {
        r.rule: r.violations
        for r in quality.evaluate(
            fact, "gold", "fact_sales", [quality.non_negative("revenue"), quality.accepted_values("has_claim")]
        ).collect()
    }
    assert rows == {"non_negative": 1, "accepted_values": 1}
    sales = spark.createDataFrame([(1,), (None,), (0,)], "quantity int")
    [row] = quality.evaluate(sales, "silver", "sales", [quality.min_value("quantity")]).collect()
    assert row.violations == 2 and not row.passed


def test_repeated_dimension_key_does_not_change_referential(spark, sf_dir):
    star = Star.from_raw(spark, sf_dir)
    doubled = Star(star.dim_category.unionByName(star.dim_category), star.dim_product.unionByName(star.dim_product),
                   star.dim_store.unionByName(star.dim_store), star.fact_sales)
    a = {r.column_name: r.violations for r in quality.gold_suite(star).where("rule = 'referential'").collect()}
    b = {r.column_name: r.violations for r in quality.gold_suite(doubled).where("rule = 'referential'").collect()}
    assert a == b
