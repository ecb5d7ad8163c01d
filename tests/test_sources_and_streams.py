"""CSV landing files, raw tables in CSV form, and streams that resume from a checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lumenlake.plans import increments, refresh, retail
from lumenlake.sources.csv_files import read_csv, write_csv
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import BRONZE_TO_RAW, RAW_SCHEMAS, RawTables
from lumenlake.streaming import landing

SALES_SCHEMA = RAW_SCHEMAS["sale_records"]


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_keeps_spaces_and_non_ascii_and_binds_by_header(spark, work_dir):
    # Made-up rows for the test: outer spaces, a comma, a quote, non-ASCII text and NULLs.
    rows = [
        (" S-1", "01-02-2023", "ST-1 ", "P-ä", 3, dt.datetime(2023, 2, 1, 8, 0, 0, 123456)),
        ('S-"2', "x,y", None, "P-2", None, dt.datetime(2023, 2, 2)),
    ]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    reordered = df.select("Quantity", "Loaded_At", "Sale_ID", "Sale_Date", "Store_ID", "Product_ID")
    write_csv(reordered, f"{work_dir}/sales")
    back = read_csv(spark, f"{work_dir}/sales", SALES_SCHEMA)
    assert back.dtypes == df.dtypes
    _same_rows(back, df)
    with open(next(os.path.join(f"{work_dir}/sales", f) for f in os.listdir(f"{work_dir}/sales") if f.endswith(".csv")), "rb") as fh:
        assert b"\r\n" in fh.read()


def test_refresh_from_csv_landing_equals_parquet_landing(spark, small_dir, work_dir):
    given = RawTables(spark, small_dir)
    for raw_name in BRONZE_TO_RAW.values():
        write_csv(given.table(raw_name), f"{work_dir}/raw/{raw_name}.csv")
    from_csv = RawTables(spark, f"{work_dir}/raw", fmt="csv")
    lake = Lake(spark, f"{work_dir}/lake")
    refresh.refresh_lake(spark, from_csv, lake, skip_dq=True)
    star = retail.Star.from_raw(spark, small_dir)
    # Empty landing text reads back as NULL, which the fact never depends on here.
    assert refresh.read_fact(lake).count() == star.fact_sales.count()
    _same_rows(lake.read("gold", "dim_store"), star.dim_store)


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SALES_SCHEMA).write.mode("append").parquet(folder)


def test_sales_stream_resumes_without_loss_or_repeats(spark, work_dir):
    t = dt.datetime(2023, 3, 1, 9)
    first = [("S-1", "01-03-2023", "ST-1", "P-1", 1, t), ("S-1", "01-03-2023", "ST-1", "P-1", 1, t), (None, "01-03-2023", "ST-1", "P-1", 1, t)]
    second = [("S-2", "bad", "ST-2", "P-1", 2, t + dt.timedelta(days=1)), ("S-3", "02-03-2023", "ST-2", "P-1", 0, t + dt.timedelta(days=1))]
    landing_dir, ckpt = f"{work_dir}/landing", f"{work_dir}/ckpt"
    lake = Lake(spark, f"{work_dir}/lake")
    _land(spark, first, landing_dir)
    landing.stream_sales_to_silver(lake, landing_dir, ckpt, max_files_per_trigger=1)
    landing.stream_sales_to_silver(lake, landing_dir, ckpt, max_files_per_trigger=1)
    _land(spark, second, landing_dir)
    landing.stream_sales_to_silver(lake, landing_dir, ckpt, max_files_per_trigger=1)
    got = refresh.read_appended_silver(lake, "sales")
    want = retail.clean_sales(spark.createDataFrame(first + second, SALES_SCHEMA))
    _same_rows(got.select(*want.columns), want)
    assert got.count() + refresh.read_appended_silver(lake, "rejects").count() == len(first + second)


def test_gold_is_built_from_silver_that_streams_feed(spark, small_dir, work_dir):
    raw = RawTables(spark, small_dir)
    lake = Lake(spark, f"{work_dir}/lake")
    later = {"sales": raw.sale_records(), "warranty": raw.warranty_claims()}
    for name, table in {"category": raw.categories(), "products": raw.products(), "stores": raw.stores()}.items():
        lake.write(table, "bronze", name)
    for name, table in later.items():
        lake.write(table.limit(0), "bronze", name)
        table.write.parquet(f"{work_dir}/{name}")
    refresh.refresh_silver(lake)
    landing.stream_sales_to_silver(lake, f"{work_dir}/sales", f"{work_dir}/ckpt-sales")
    landing.stream_claims_to_silver(lake, f"{work_dir}/warranty", f"{work_dir}/ckpt-warranty")
    full = retail.Star.from_raw(spark, small_dir).fact_sales
    refresh.refresh_gold(lake)
    _same_rows(refresh.read_fact(lake), full)
    refresh.refresh_silver(lake)  # Bronze has the streamed rows too
    refresh.refresh_gold(lake)
    _same_rows(refresh.read_fact(lake), full)


def test_daily_revenue_counts_only_rows_within_the_lateness_margin(spark, work_dir):
    prices = spark.createDataFrame([("P-1", 10)], "product_id string, price int")
    t = dt.datetime(2023, 3, 20, 9)
    rows = [
        ("S-1", "18-03-2023", "ST-1", "P-1", 2, t),
        ("S-2", "01-03-2023", "ST-1", "P-1", 5, t),
        ("S-3", "13-03-2023", "ST-1", "P-1", 1, t),
        ("S-4", "19-03-2023", None, "P-9", 3, t),
        ("S-5", "25-03-2023", "ST-2", "P-1", 1, t),
    ]
    later = [("S-6", "02-05-2023", "ST-1", "P-1", 1, dt.datetime(2023, 5, 2, 9))]
    landing_dir, out, ckpt = f"{work_dir}/landing", f"{work_dir}/daily", f"{work_dir}/ckpt"
    for arrived in (rows, later):
        _land(spark, arrived, landing_dir)
        landing.stream_daily_store_revenue(spark, landing_dir, out, ckpt)

    def totals(**options):
        found = landing.daily_store_revenue(spark, out, prices, **options).collect()
        return {(r.store_id, r.sale_date): (r.revenue, r.units, r.sale_rows) for r in found}

    closed = {
        ("ST-1", dt.date(2023, 3, 18)): (20, 2, 1),
        ("ST-1", dt.date(2023, 3, 13)): (10, 1, 1),
        (None, dt.date(2023, 3, 19)): (None, 3, 1),
        ("ST-2", dt.date(2023, 3, 25)): (10, 1, 1),
    }
    assert totals(closed_only=True) == closed
    assert totals() == closed | {("ST-1", dt.date(2023, 5, 2)): (10, 1, 1)}
    prices = spark.createDataFrame([("P-1", 7)], "product_id string, price int")  # a new price holds for all days
    assert totals()[("ST-1", dt.date(2023, 3, 18))] == (14, 2, 1)


def test_daily_revenue_parses_each_sale_date_once(spark, small_dir):
    sums = landing.partial_sums(RawTables(spark, small_dir).sale_records())
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_daily_revenue_does_not_depend_on_file_order(spark, small_dir, work_dir):
    prices = retail.silver_products(spark, small_dir).select("product_id", "price")
    sales = RawTables(spark, small_dir).sale_records()
    sales.write.parquet(f"{work_dir}/all")
    landing.stream_daily_store_revenue(spark, f"{work_dir}/all", f"{work_dir}/once", f"{work_dir}/ckpt-once")
    want = landing.daily_store_revenue(spark, f"{work_dir}/once", prices)
    landing_dir, out, ckpt = f"{work_dir}/landing", f"{work_dir}/daily", f"{work_dir}/ckpt"
    for half in sales.randomSplit([0.5, 0.5], seed=3):
        half.repartition(12).write.mode("append").parquet(landing_dir)
        landing.stream_daily_store_revenue(spark, landing_dir, out, ckpt, max_files_per_trigger=5)
    _same_rows(landing.daily_store_revenue(spark, out, prices), want)


def test_csv_files_may_lack_optional_columns_and_bring_others(spark, small_dir, work_dir):
    given = RawTables(spark, small_dir)
    for raw_name in BRONZE_TO_RAW.values():
        table = given.table(raw_name).drop("Loaded_At", "Repair_Status")
        if raw_name == "sale_records":
            table = table.withColumn("Till", F.lit("T-1"))
        write_csv(table, f"{work_dir}/raw/{raw_name}.csv")
    lake = Lake(spark, f"{work_dir}/lake")
    report = refresh.refresh_lake(spark, RawTables(spark, f"{work_dir}/raw", fmt="csv"), lake, skip_dq=True).report
    names = {(r.layer, r.table_name): r.columns for r in refresh.with_column_names(report, lake).collect()}
    assert names["bronze", "sales"] == ["Product_ID", "Quantity", "Sale_Date", "Sale_ID", "Store_ID", "Till"]
    assert names["silver", "sales"] == ["product_id", "quantity", "sale_date", "sale_id", "store_id", "till"]
    assert names["gold", "fact_sales"] == sorted(retail.FACT_COLUMNS)
    assert refresh.read_silver(lake).sales.where("till = 'T-1'").count() == retail.silver_sales(spark, small_dir).count()
    assert refresh.read_fact(lake).columns == retail.FACT_COLUMNS
    rows = refresh.read_fact(lake).count()
    increments.merge_batch(lake, "with-arrivals", given.sale_records(), given.warranty_claims())
    assert refresh.read_fact(lake).count() == 2 * rows
    refresh.refresh_silver(lake)
    assert refresh.read_silver(lake).sales.where("loaded_at is not null").count() == rows
