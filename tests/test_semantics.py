"""Hand-built rows for the cleaning rules, and plan-level checks."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from lumenlake.functions.dates import coerce_to_date, parse_day_first, parse_iso
from lumenlake.functions.keys import hash_key
from lumenlake.plans import kpi, quality, retail
from lumenlake.plans.retail import Silver, Star

SALES_SCHEMA = "Sale_ID string, Sale_Date string, Store_ID string, Product_ID string, Quantity int, Loaded_At timestamp_ntz"


def test_day_first_dates_are_exact(spark):
    texts = ["03-04-2023", "1-2-2023", "2023-06-16", "16-06-2023 10:00:00", " 16-06-2023", "31-02-2023", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day_first("t").alias("d")).collect()]
    assert got == [dt.date(2023, 4, 3)] + [None] * 7


def test_dates_of_both_layouts_follow_the_calendar(spark):
    parts = [(y, m, d) for y in ("1900", "2000", "2023", "2024") for m in range(14) for d in range(33)]
    df = spark.createDataFrame([(f"{d:02d}-{m:02d}-{y}", f"{y}-{m:02d}-{d:02d}") for y, m, d in parts], "t string, i string")
    parsed = df.select("i", parse_day_first("t").alias("a"), parse_iso("i").alias("b"))

    def day(text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    assert all(row.a == row.b == day(row.i) for row in parsed.collect())
    broken = spark.createDataFrame([("16-06-2023\n", "2023-06-16\n")], "t string, i string")
    assert tuple(broken.select(parse_day_first("t"), parse_iso("i")).first()) == (None, None)
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()  # no datetime pattern per row


def test_strict_dates_fail_the_job(spark):
    df = spark.createDataFrame([("1-2-2023",)], "t string")
    with pytest.raises(PySparkException):
        df.select(parse_day_first("t", strict=True)).collect()


def test_launch_date_from_string_date_and_timestamp(spark):
    want = dt.date(2021, 5, 17)
    frames = [
        spark.createDataFrame([("2021-05-17",)], "d string"),
        spark.createDataFrame([(want,)], "d date"),
        spark.createDataFrame([(dt.datetime(2021, 5, 17, 13, 30),)], "d timestamp_ntz"),
    ]
    for df in frames:
        assert df.select(coerce_to_date(df, "d").alias("d")).first().d == want


def test_sales_filters_and_keeps_repeats(spark):
    now = dt.datetime(2023, 1, 5, 10, 0)
    rows = [
        ("S-1", "01-01-2023", "ST-1", "P-1", 2, now),
        ("S-1", "01-01-2023", "ST-1", "P-1", 2, now),
        (None, "01-01-2023", "ST-1", "P-1", 2, now),
        ("S-2", "01-01-2023", "ST-1", "P-1", None, now),
        ("S-3", "01-01-2023", "ST-1", "P-1", 0, now),
        ("S-4", "01-01-2023", "ST-1", "P-1", -1, now),
        ("S-5", "bad", None, "P-9", 1, now),
    ]
    out = retail.clean_sales(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert sorted(r.sale_id for r in out) == ["S-1", "S-1", "S-5"]
    assert [r.sale_date for r in out if r.sale_id == "S-5"] == [None]


def test_revenue_does_not_overflow(spark):
    sales = retail.clean_sales(
        spark.createDataFrame([("S-1", "01-01-2023", "ST-1", "P-1", 2_000_000, dt.datetime(2023, 1, 1))], SALES_SCHEMA)
    )
    products = retail.clean_products(
        spark.createDataFrame([("P-1", "Phone", "CAT-1", "2020-01-01", 1965)], "Product_ID string, Product_Name string, Category_ID string, Launch_Date string, Price int")
    )
    stores = retail.clean_stores(spark.createDataFrame([("ST-1", "A", "B", "C")], "Store_ID string, Store_Name string, City string, Country string"))
    category = retail.clean_category(spark.createDataFrame([("CAT-1", "Phones")], "category_id string, category_name string"))
    warranty = retail.clean_warranty(
        spark.createDataFrame([], "Claim_ID string, Claim_Date string, Sale_ID string, Repair_Status string, Loaded_At timestamp_ntz")
    )
    star = Star.from_silver(Silver(category, products, stores, sales, warranty))
    row = star.fact_sales.first()
    assert row.revenue == 3_930_000_000 and row.has_claim == 0 and row.category_key is not None


def test_survivor_is_first_in_code_point_order_and_cleaning_is_idempotent(spark):
    rows = [("CAT-1", "b"), ("CAT-1", "B"), ("CAT-1", None), ("CAT-2", "x"), ("CAT-2", "x"), (None, "n")]
    raw = spark.createDataFrame(rows, "category_id string, category_name string")
    once = retail.clean_category(raw)
    assert sorted(map(tuple, once.collect())) == [("CAT-1", "B"), ("CAT-2", "x")]
    twice = retail.clean_category(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_silver_products_clean_again_unchanged(spark, odd_dir):
    once = retail.silver_products(spark, odd_dir)
    twice = retail.clean_products(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_keys_survive_repartitioning_and_new_members(spark, sf_dir):
    dim = retail.dim_store(spark, sf_dir)
    moved = retail.build_dim_store(retail.silver_stores(spark, sf_dir).repartition(7))
    assert dim.exceptAll(moved).count() == 0
    extra = spark.createDataFrame([("ST-NEW", "n", "c", "k")], "store_id string, store_name string, city string, country string")
    grown = retail.build_dim_store(retail.silver_stores(spark, sf_dir).unionByName(extra))
    assert dim.exceptAll(grown).count() == 0


def test_hash_key_matches_known_value(spark):
    [row] = spark.createDataFrame([("P-1",), (None,)], "id string").select(hash_key("id").alias("k")).collect()[:1]
    assert row.k == 403561733716020219


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: retail.fact_sales(s, d),
        lambda s, d: kpi.kpi_country_category(s, d),
        lambda s, d: quality.dq_gold_suite(s, d),
        lambda s, d: quality.dq_silver_suite(s, d),
    ],
)
def test_no_python_evaluation_in_plans(spark, sf_dir, build):
    plan = _plan(build(spark, sf_dir))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_gold_suite_scans_the_sales_once(spark, sf_dir):
    plan = _plan(quality.dq_gold_suite(spark, sf_dir))
    scans = [line for line in plan.split("\n") if line.startswith("(") and "Scan parquet" in line]
    locations = [line for line in plan.split("\n") if line.startswith("Location:") and "sale_records" in line]
    assert scans and len(locations) == 1


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(retail.silver_sales(spark, sf_dir))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters:")]
    assert pushed and all(f in pushed[0] for f in ("IsNotNull(Sale_ID)", "IsNotNull(Quantity)", "GreaterThan(Quantity,0)"))


def test_only_needed_columns_are_read(spark, sf_dir):
    plan = _plan(kpi.kpi_total_revenue(spark, sf_dir))
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema:") and "Sale_ID" in line]
    assert schemas and all("Loaded_At" not in line for line in schemas)


def test_wall_clock_literal_ignores_session_time_zone(spark):
    from lumenlake.functions.dates import wall_clock

    value = dt.datetime(2024, 12, 31, 23, 59, 58, 123456)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(wall_clock(value).alias("t")).first().t == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
