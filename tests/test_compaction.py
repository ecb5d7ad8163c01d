"""Compaction of a lake of many small files: same rows, fewer files, and every stop can be resumed."""

import pytest
from pyspark.sql import functions as F

from lumenlake.plans import compaction, increments, refresh
from lumenlake.sources.lake import FILE, IncompleteTableError, Lake
from lumenlake.sources.raw import RawTables


class Stopped(Exception):
    pass


def _same_rows(a, b):
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def scattered(spark, work_dir):
    """Two tables of many small files with odd partition names, nulls and repeated rows, and what they hold."""
    lake = Lake(spark, work_dir)
    rows = spark.range(600).select((F.col("id") % 200).alias("id"), F.lit("x").alias("text"))
    month = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "a:b/c d%").otherwise("2024-01")
    lake.write(rows.repartition(12), "bronze", "stores")
    lake.write(rows.withColumn(refresh.FACT_PARTITION, month).repartition(12), "gold", "fact_sales", [refresh.FACT_PARTITION])
    return lake, {("bronze", "stores"): rows, ("gold", "fact_sales"): rows.withColumn(refresh.FACT_PARTITION, month)}


def test_small_files_are_merged_once(spark, scattered):
    lake, expected = scattered
    report = compaction.compact_lake(lake, tables=list(expected)).collect()
    assert [tuple(r) for r in report] == [("bronze", "stores", 600, 12, 1), ("gold", "fact_sales", 600, 36, 3)]
    for table, rows in expected.items():
        _same_rows(lake.read(*table), rows)
    files = sorted(lake.read("gold", "fact_sales").inputFiles())
    again = compaction.compact_lake(lake, tables=list(expected)).collect()
    assert [(r.files_before, r.files_after) for r in again] == [(1, 1), (3, 3)]
    assert sorted(lake.read("gold", "fact_sales").inputFiles()) == files


def test_large_files_stay_and_sizes_follow_the_target(spark, work_dir):
    lake = Lake(spark, work_dir)
    lake.write(spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("h")).repartition(30), "gold", "dim_store")
    target = 400_000
    before, after = compaction.compact_table(lake, "gold", "dim_store", target)
    sizes = sorted(lake.file_sizes("gold", "dim_store")[""])
    assert before == 30 and 1 < after < 30 and sizes[0] + sizes[1] >= target / 2
    assert lake.read("gold", "dim_store").distinct().count() == 40_000


def test_a_table_of_empty_files_stays_readable(spark, work_dir):
    lake = Lake(spark, work_dir)
    lake.write(spark.range(1).limit(0), "gold", "dim_store")
    lake.read("gold", "dim_store").write.mode("append").parquet(lake.path("gold", "dim_store"))
    assert compaction.compact_table(lake, "gold", "dim_store") == (2, 1)
    assert lake.read("gold", "dim_store").count() == 0


@pytest.mark.parametrize("step", ["before staging", "before replacing", "while replacing", "before clearing", "while clearing"])
def test_the_next_run_finishes_after_a_stop(spark, scattered, monkeypatch, step):
    lake, expected = scattered
    finish, forget = Lake.finish_rewrite, Lake._forget_rewrite

    def stop_finish(self, layer, table, by=None):
        if self._committed(self._staged(layer, table)):
            if step == "while replacing" and by:  # some months are gone already
                none = spark.createDataFrame([], "id bigint, text string")
                none.write.mode("overwrite").parquet(f"{self.path(layer, table)}/{by[0]}=2024-01")
            raise Stopped
        finish(self, layer, table, by)

    def stop_forget(self, layer, table):
        if self._committed(self._staged(layer, table)):
            if step == "while clearing":
                spark.createDataFrame([], "_file int").write.mode("overwrite").parquet(self._staged(layer, table))
            raise Stopped
        forget(self, layer, table)

    for table in expected:
        with monkeypatch.context() as patch:
            if step == "before staging":
                patch.setattr(Lake, "rewrite", lambda *_: (_ for _ in ()).throw(Stopped))
            elif "clearing" in step:
                patch.setattr(Lake, "_forget_rewrite", stop_forget)
            else:
                patch.setattr(Lake, "finish_rewrite", stop_finish)
            with pytest.raises(Stopped):
                compaction.compact_table(lake, *table)
        if step != "before staging":
            with pytest.raises(IncompleteTableError):
                lake.read(*table)
    compaction.compact_lake(lake, tables=list(expected))
    for table, rows in expected.items():
        _same_rows(lake.read(*table), rows)
        assert all(len(sizes) == 1 for sizes in lake.file_sizes(*table).values())


def test_a_merge_after_a_stopped_compaction_loses_nothing(spark, small_dir, work_dir, monkeypatch):
    lake = Lake(spark, work_dir)
    refresh.refresh_lake(spark, RawTables(spark, small_dir), lake, skip_dq=True)
    sales = refresh.read_silver(lake).sales.count()
    silver = lake.read("silver", "sales")
    silver.repartition(6).write.mode("append").partitionBy("load_batch").parquet(lake.path("silver", "sales"))  # all rows twice

    def stop(self, layer, table, by=None):
        if self._committed(self._staged(layer, table)):
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(Lake, "finish_rewrite", stop)
        with pytest.raises(Stopped):
            compaction.compact_table(lake, "silver", "sales")
    raw = RawTables(spark, small_dir)
    batch = raw.sale_records().where("Quantity > 0 and Sale_ID is not null").limit(5)
    increments.merge_batch(lake, "b", batch, raw.warranty_claims().limit(0))
    assert refresh.read_silver(lake).sales.count() == 2 * sales + 5


def test_merging_files_shuffles_no_row(spark, scattered):
    lake, expected = scattered
    for (layer, table), by in {("bronze", "stores"): [], ("gold", "fact_sales"): [refresh.FACT_PARTITION]}.items():
        staged = lake.read(layer, table).withColumn(FILE, F.lit(2))
        merged = lake._merged(staged, by)
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
        assert merged.rdd.getNumPartitions() == 2 * (3 if by else 1)
        _same_rows(merged.drop(FILE), lake.read(layer, table))
