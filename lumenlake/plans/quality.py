"""Data-quality rules, suites and the gate.

A rule reports ``(layer, table_name, rule, column_name, violations, passed)``
and fails on a single violation. Each rule states its own NULL policy:

- ``not_empty``: one violation when the table has no rows (``column_name`` '*').
- ``not_null``: rows where the column is NULL.
- ``min_value``: rows where the column is NULL or below the bound (NULL fails).
- ``non_negative``: rows below zero (NULL passes).
- ``accepted_values``: non-NULL values outside the accepted set (NULL passes).
- ``referential``: fact rows whose key is NULL or missing from its dimension.

All rules of one table are evaluated in a single aggregation, so a suite
scans each table once; dimension keys for the referential rules are made
distinct and broadcast behind a size check, so repeated dimension keys never
change a count. Only the gate brings results to the driver, and those are a
fixed number of rule rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.operators.columns import find_column
from lumenlake.operators.joins import matched_marker
from lumenlake.plans.retail import SILVER_KEYS, Silver, Star, with_star
from lumenlake.sources.raw import BRONZE_TO_RAW, RawTables

REPORT_COLUMNS = ["layer", "table_name", "rule", "column_name", "violations", "passed"]
REPORT_SCHEMA = (
    "layer string, table_name string, rule string, column_name string, violations bigint, passed boolean"
)
MIN_QUANTITY = 1
ACCEPTED_CLAIM_FLAGS = (0, 1)
GOLD_NOT_NULL = ["sale_id", "store_key", "product_key", "category_key", "revenue"]
REFERENTIAL = [("store_key", "dim_store"), ("product_key", "dim_product"), ("category_key", "dim_category")]


@dataclass(frozen=True)
class Check:
    """One rule on one table: ``violation`` is a row predicate, or None for not_empty."""

    rule: str
    column: str
    violation: Column | None = None

    def count(self) -> Column:
        if self.violation is None:
            return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
        return F.count_if(F.coalesce(self.violation, F.lit(False))).cast("long")


def not_empty() -> Check:
    return Check("not_empty", "*")


def not_null(column: str, name: str | None = None) -> Check:
    return Check("not_null", name or column, F.col(column).isNull())


def min_value(column: str, bound: int = MIN_QUANTITY, name: str | None = None) -> Check:
    return Check("min_value", name or column, F.col(column).isNull() | (F.col(column) < bound))


def non_negative(column: str) -> Check:
    return Check("non_negative", column, F.col(column) < 0)


def accepted_values(column: str, values: tuple = ACCEPTED_CLAIM_FLAGS) -> Check:
    return Check("accepted_values", column, F.col(column).isNotNull() & ~F.col(column).isin(*values))


def referential(column: str, marker: str) -> Check:
    return Check("referential", column, ~F.col(marker))


def evaluate(df: DataFrame, layer: str, table: str, checks: list[Check]) -> DataFrame:
    """All ``checks`` of one table in one aggregation, as report rows."""
    counts = df.agg(*[c.count().alias(f"_v{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(table).alias("table_name"),
                F.lit(c.rule).alias("rule"),
                F.lit(c.column).alias("column_name"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- Silver rules -------------------------------------------------------------------


def silver_checks(table: str, with_not_empty: bool = True, with_not_null: bool = True) -> list[Check]:
    checks = []
    if with_not_empty:
        checks.append(not_empty())
    if with_not_null:
        checks.append(not_null(SILVER_KEYS[table]))
    if table == "sales":
        checks.append(min_value("quantity"))
    return checks


def silver_suite(silver: Silver) -> DataFrame:
    """Eleven rules: not_empty and not_null on the key of each table, and sales quantity >= 1."""
    return union_all(
        [evaluate(df, "silver", name, silver_checks(name)) for name, df in silver.tables().items()]
    )


def raw_suite(bronze: dict[str, DataFrame]) -> DataFrame:
    """The Silver rules applied to raw tables, keys found ignoring case."""
    frames = []
    for name, df in bronze.items():
        key = SILVER_KEYS[name]
        checks = [not_empty()]
        found = find_column(df, key)
        if found:
            checks.append(not_null(found, key))
        if name == "sales":
            quantity = find_column(df, "quantity")
            if quantity:
                checks.append(min_value(quantity, MIN_QUANTITY, "quantity"))
        frames.append(evaluate(df, "raw", name, checks))
    return union_all(frames)


# -- Gold rules ---------------------------------------------------------------------


def with_dimension_markers(star: Star) -> DataFrame:
    """The fact with one boolean per dimension: does the row's key resolve?"""
    dims = star.tables()
    fact = star.fact_sales
    for key, dim in REFERENTIAL:
        fact = matched_marker(fact, dims[dim], key, f"_in_{dim}", small=star.small.get(dim))
    return fact


def gold_checks(
    with_not_empty: bool = True,
    with_not_null: bool = True,
    with_non_negative: bool = True,
    with_accepted: bool = True,
    with_referential: bool = True,
) -> list[Check]:
    checks = []
    if with_not_empty:
        checks.append(not_empty())
    if with_not_null:
        checks += [not_null(c) for c in GOLD_NOT_NULL]
    if with_non_negative:
        checks.append(non_negative("revenue"))
    if with_accepted:
        checks.append(accepted_values("has_claim"))
    if with_referential:
        checks += [referential(key, f"_in_{dim}") for key, dim in REFERENTIAL]
    return checks


def gold_suite(star: Star, **only) -> DataFrame:
    """Eleven rules on the fact in one scan of it."""
    checks = gold_checks(**only)
    fact = with_dimension_markers(star) if any(c.rule == "referential" for c in checks) else star.fact_sales
    return evaluate(fact, "gold", "fact_sales", checks)


# -- Gate ---------------------------------------------------------------------------


class QualityGateError(RuntimeError):
    """Raised after all rules ran, when the verdict is FAIL and failing was asked for."""


@dataclass
class GateResult:
    report: DataFrame
    verdict: str
    failed_rules: list[str]


def run_gate(
    silver: Silver, star: Star, layer: str = "all", fail_on_error: bool = False
) -> GateResult:
    """Evaluate every rule of the chosen layers, then give a PASS or FAIL verdict.

    Every rule is evaluated before any verdict. With ``fail_on_error`` a FAIL
    raises ``QualityGateError`` naming the failed rules; otherwise it is
    advisory.
    """
    if layer not in ("silver", "gold", "all"):
        raise ValueError(f"layer must be silver, gold or all, not {layer!r}")
    frames = []
    if layer in ("silver", "all"):
        frames.append(silver_suite(silver))
    if layer in ("gold", "all"):
        frames.append(gold_suite(star))
    report = union_all(frames)
    rows = report.collect()
    failed = [f"{r.layer}.{r.table_name}.{r.rule}({r.column_name})={r.violations}" for r in rows if not r.passed]
    verdict = "FAIL" if failed else "PASS"
    result_df = report.sparkSession.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
    if fail_on_error and failed:
        raise QualityGateError(f"data quality {verdict}: " + ", ".join(failed))
    return GateResult(result_df, verdict, failed)


# -- Row-level tracing ----------------------------------------------------------------


def tag_violations(df: DataFrame, layer: str, table: str, checks: list[Check], row_id: str) -> DataFrame:
    """One output row per (row, broken rule), from a single pass over ``df``.

    Each row gets the array of rules it breaks, which is then exploded; a row
    that breaks nothing yields no output.
    """
    tags = F.array(
        *[
            F.when(F.coalesce(c.violation, F.lit(False)), F.struct(F.lit(c.rule).alias("rule"), F.lit(c.column).alias("column_name")))
            for c in checks
        ]
    )
    broken = F.filter(tags, lambda t: t.isNotNull())
    return df.select(F.col(row_id).cast("string").alias("row_id"), F.explode(broken).alias("_tag")).select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.col("_tag.rule").alias("rule"),
        F.col("_tag.column_name").alias("column_name"),
        "row_id",
    )


def violating_rows(silver: Silver, star: Star) -> DataFrame:
    """Every row that breaks a row-level rule, with the rule and the row's id; one pass per table."""
    frames = []
    for name, df in silver.tables().items():
        key = SILVER_KEYS[name]
        row_id = "sale_id" if name == "sales" else key
        frames.append(tag_violations(df, "silver", name, silver_checks(name, with_not_empty=False), row_id))
    fact = with_dimension_markers(star)
    frames.append(tag_violations(fact, "gold", "fact_sales", gold_checks(with_not_empty=False), "sale_id"))
    return union_all(frames)


def orphan_fact_rows(star: Star) -> DataFrame:
    """Fact rows whose key for a dimension is NULL or missing from it, once per dimension.

    One pass over the fact: each row carries the dimensions it fails to
    resolve, exploded into one output row each.
    """
    fact = with_dimension_markers(star)
    missing = F.filter(
        F.array(*[F.when(~F.col(f"_in_{dim}"), F.lit(dim)) for _, dim in REFERENTIAL]), lambda d: d.isNotNull()
    )
    return fact.select(
        F.explode(missing).alias("dimension"), "sale_id", "sale_date", "quantity", "price", "revenue"
    )


# -- Queries over raw tables ----------------------------------------------------------


def _build(spark: SparkSession, raw_dir: str) -> tuple[Silver, Star]:
    silver = Silver.from_raw(spark, raw_dir)
    return silver, Star.from_silver(silver)


def dq_not_empty(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver, star = _build(spark, raw_dir)
    frames = [evaluate(df, "silver", n, [not_empty()]) for n, df in silver.tables().items()]
    frames.append(gold_suite(star, with_not_null=False, with_non_negative=False, with_accepted=False, with_referential=False))
    return union_all(frames)


def dq_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver, star = _build(spark, raw_dir)
    frames = [evaluate(df, "silver", n, [not_null(SILVER_KEYS[n])]) for n, df in silver.tables().items()]
    frames.append(gold_suite(star, with_not_empty=False, with_non_negative=False, with_accepted=False, with_referential=False))
    return union_all(frames)


def dq_min_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return evaluate(Silver.from_raw(spark, raw_dir).sales, "silver", "sales", [min_value("quantity")])


def dq_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    return evaluate(Star.from_raw(spark, raw_dir).fact_sales, "gold", "fact_sales", [non_negative("revenue")])


def dq_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return evaluate(Star.from_raw(spark, raw_dir).fact_sales, "gold", "fact_sales", [accepted_values("has_claim")])


def dq_referential(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold_suite(
        Star.from_raw(spark, raw_dir),
        with_not_empty=False, with_not_null=False, with_non_negative=False, with_accepted=False,
    )


def dq_silver_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver_suite(Silver.from_raw(spark, raw_dir))


def dq_gold_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold_suite(Star.from_raw(spark, raw_dir))


def dq_raw_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return raw_suite({bronze: raw.table(name) for bronze, name in BRONZE_TO_RAW.items()})


def dq_gate(spark: SparkSession, raw_dir: str, layer: str = "all", fail_on_error: bool = False) -> DataFrame:
    silver, star = _build(spark, raw_dir)
    return run_gate(silver, star, layer, fail_on_error).report


def dq_violating_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver, star = _build(spark, raw_dir)
    return violating_rows(silver, star)


def orphan_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orphan_fact_rows(Star.from_raw(spark, raw_dir))


# -- Reference SQL (DuckDB) -----------------------------------------------------------


def _rule_sql(layer: str, table: str, rule: str, column: str, violations: str, source: str) -> str:
    return (
        f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"CAST({violations} AS BIGINT) AS violations, CAST({violations} AS BIGINT) = 0 AS passed FROM {source}"
    )


def _not_empty_sql(layer: str, table: str, source: str) -> str:
    return _rule_sql(layer, table, "not_empty", "*", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", source)


def _count_sql(layer: str, table: str, rule: str, column: str, predicate: str, source: str) -> str:
    return _rule_sql(layer, table, rule, column, f"count(*) FILTER (WHERE {predicate})", source)


_SILVER_SOURCES = {
    "category": "silver_category",
    "products": "silver_products",
    "sales": "silver_sales",
    "stores": "silver_stores",
    "warranty": "silver_warranty",
}

REFERENTIAL_SQL = {
    "store_key": "f.store_key IS NULL OR f.store_key NOT IN (SELECT store_key FROM dim_store WHERE store_key IS NOT NULL)",
    "product_key": "f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)",
    "category_key": "f.category_key IS NULL OR f.category_key NOT IN (SELECT category_key FROM dim_category WHERE category_key IS NOT NULL)",
}

_SILVER_NOT_EMPTY = [_not_empty_sql("silver", t, s) for t, s in _SILVER_SOURCES.items()]
_SILVER_NOT_NULL = [
    _count_sql("silver", t, "not_null", SILVER_KEYS[t], f"{SILVER_KEYS[t]} IS NULL", s)
    for t, s in _SILVER_SOURCES.items()
]
_SILVER_MIN_VALUE = _count_sql("silver", "sales", "min_value", "quantity", "quantity IS NULL OR quantity < 1", "silver_sales")
_GOLD_NOT_EMPTY = _not_empty_sql("gold", "fact_sales", "fact_sales")
_GOLD_NOT_NULL = [_count_sql("gold", "fact_sales", "not_null", c, f"{c} IS NULL", "fact_sales") for c in GOLD_NOT_NULL]
_GOLD_NON_NEGATIVE = _count_sql("gold", "fact_sales", "non_negative", "revenue", "revenue < 0", "fact_sales")
_GOLD_ACCEPTED = _count_sql(
    "gold", "fact_sales", "accepted_values", "has_claim", "has_claim IS NOT NULL AND has_claim NOT IN (0, 1)", "fact_sales"
)
_GOLD_REFERENTIAL = [
    _count_sql("gold", "fact_sales", "referential", k, p, "fact_sales f") for k, p in REFERENTIAL_SQL.items()
]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DQ_NOT_EMPTY_SQL = with_star(_union(_SILVER_NOT_EMPTY + [_GOLD_NOT_EMPTY]))
DQ_NOT_NULL_SQL = with_star(_union(_SILVER_NOT_NULL + _GOLD_NOT_NULL))
DQ_MIN_VALUE_SQL = with_star(_SILVER_MIN_VALUE)
DQ_NON_NEGATIVE_SQL = with_star(_GOLD_NON_NEGATIVE)
DQ_ACCEPTED_VALUES_SQL = with_star(_GOLD_ACCEPTED)
DQ_REFERENTIAL_SQL = with_star(_union(_GOLD_REFERENTIAL))
DQ_SILVER_SUITE_SQL = with_star(_union(_SILVER_NOT_EMPTY + _SILVER_NOT_NULL + [_SILVER_MIN_VALUE]))
DQ_GOLD_SUITE_SQL = with_star(
    _union([_GOLD_NOT_EMPTY] + _GOLD_NOT_NULL + [_GOLD_NON_NEGATIVE, _GOLD_ACCEPTED] + _GOLD_REFERENTIAL)
)
DQ_GATE_SQL = with_star(
    _union(
        _SILVER_NOT_EMPTY + _SILVER_NOT_NULL + [_SILVER_MIN_VALUE, _GOLD_NOT_EMPTY] + _GOLD_NOT_NULL
        + [_GOLD_NON_NEGATIVE, _GOLD_ACCEPTED] + _GOLD_REFERENTIAL
    )
)

_RAW_SOURCES = {
    "category": ("categories", "category_id"),
    "products": ("products", "Product_ID"),
    "sales": ("sale_records", "Sale_ID"),
    "stores": ("stores", "Store_ID"),
    "warranty": ("warranty_claims", "Claim_ID"),
}
DQ_RAW_SUITE_SQL = _union(
    [_not_empty_sql("raw", t, src) for t, (src, _) in _RAW_SOURCES.items()]
    + [_count_sql("raw", t, "not_null", SILVER_KEYS[t], f"{col} IS NULL", src) for t, (src, col) in _RAW_SOURCES.items()]
    + [_count_sql("raw", "sales", "min_value", "quantity", "Quantity IS NULL OR Quantity < 1", "sale_records")]
)


def _orphans_sql(dim: str, key: str) -> str:
    return (
        f"SELECT '{dim}' AS dimension, sale_id, sale_date, quantity, price, revenue FROM fact_sales f "
        f"WHERE {REFERENTIAL_SQL[key]}"
    )


ORPHAN_ROWS_SQL = with_star(_union([_orphans_sql(dim, key) for key, dim in REFERENTIAL]))


def _trace_sql(layer: str, table: str, rule: str, column: str, predicate: str, source: str, row_id: str) -> str:
    return (
        f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"CAST({row_id} AS VARCHAR) AS row_id FROM {source} WHERE {predicate}"
    )


DQ_VIOLATING_ROWS_SQL = with_star(
    _union(
        [
            _trace_sql("silver", t, "not_null", SILVER_KEYS[t], f"{SILVER_KEYS[t]} IS NULL", s, SILVER_KEYS[t])
            for t, s in _SILVER_SOURCES.items()
        ]
        + [_trace_sql("silver", "sales", "min_value", "quantity", "quantity IS NULL OR quantity < 1", "silver_sales", "sale_id")]
        + [_trace_sql("gold", "fact_sales", "not_null", c, f"{c} IS NULL", "fact_sales", "sale_id") for c in GOLD_NOT_NULL]
        + [
            _trace_sql("gold", "fact_sales", "non_negative", "revenue", "revenue < 0", "fact_sales", "sale_id"),
            _trace_sql(
                "gold", "fact_sales", "accepted_values", "has_claim",
                "has_claim IS NOT NULL AND has_claim NOT IN (0, 1)", "fact_sales", "sale_id",
            ),
        ]
        + [
            _trace_sql("gold", "fact_sales", "referential", k, p, "fact_sales f", "sale_id")
            for k, p in REFERENTIAL_SQL.items()
        ]
    )
)
