"""Claim flags with a sale id that holds half of all rows."""

from pyspark.sql import functions as F

from lumenlake.operators.joins import existence_flag, frequent_keys
from lumenlake.plans import retail

HOT = "S-hot"  # made up


def test_frequent_keys_are_found_and_spread_over_tasks(spark):
    # Made-up sales: one id has half of the rows, and some rows have none.
    ids = F.when(F.col("id") % 2 == 0, HOT).when(F.col("id") % 10 == 1, None).otherwise(F.concat(F.lit("S-"), "id"))
    facts = spark.range(0, 4000, 1, 16).select(ids.alias("sale_id"), "id")
    claims = spark.range(0, 4000, 7).select(F.concat(F.lit("S-"), "id").alias("sale_id"))
    claims = claims.unionByName(spark.createDataFrame([(HOT,)] * 50 + [(None,)], "sale_id string"))
    frequent = frequent_keys(facts, "sale_id")
    assert frequent == [HOT]

    plain = existence_flag(facts, claims, "sale_id", "flag")
    spread = existence_flag(facts, claims, "sale_id", "flag", frequent)
    assert plain.columns == spread.columns
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, spread.collect()), key=repr)

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)

        def tasks(df):
            rows = df.select("sale_id", "flag", F.spark_partition_id().alias("task")).collect()
            return len({r.task for r in rows if r.sale_id == HOT and r.flag == 1})

        assert tasks(existence_flag(facts.coalesce(16), claims, "sale_id", "flag")) == 1
        assert tasks(existence_flag(facts, claims, "sale_id", "flag", frequent_keys(facts, "sale_id"))) > 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_rows_have_no_frequent_keys(spark):
    assert frequent_keys(spark.createDataFrame([], "sale_id string"), "sale_id") == []


def test_the_fact_is_the_same_with_frequent_sales_spread(spark, small_dir, monkeypatch):
    plain = retail.fact_sales(spark, small_dir)
    most_sent = plain.groupBy("sale_id").count().orderBy(F.desc("count")).first()["sale_id"]
    monkeypatch.setattr(retail, "fits_one_task", lambda _: False)
    monkeypatch.setattr(retail, "frequent_keys", lambda *_: [most_sent])
    spread = retail.fact_sales(spark, small_dir)
    assert plain.exceptAll(spread).isEmpty() and spread.exceptAll(plain).isEmpty()
