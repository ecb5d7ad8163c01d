"""Rolling a load back: the lake ends as if the load had never landed, also after stops."""

import datetime as dt
import shutil
from collections import Counter

import pytest

from lumenlake.plans import increments, refresh, rollback
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RAW_SCHEMAS, RawTables
from tests.oracle import assert_same

GOOD, BAD = dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 2, 23, 59, 59, 999999)
# Made-up landing rows. The faulty day brings the only sales of April and the only undated one, a second copy
# of S-1, a row that cleaning rejects, and claims: the only one of S-2, and one more of S-1.
SALES = [
    ("S-1", "01-03-2024", "ST-1", "P-1", 2, GOOD),
    ("S-2", "02-03-2024", "ST-1", "P-1", 1, GOOD),
    ("S-3", "02-02-2024", "ST-1", "unknown", 1, GOOD),
    ("S-1", "01-03-2024", "ST-1", "P-1", 2, BAD),
    ("S-4", "01-04-2024", "ST-1", "P-1", 5, BAD),
    ("S-5", None, "ST-1", "P-1", 5, BAD),
    (None, "01-03-2024", "ST-1", "P-1", 5, BAD),
]
CLAIMS = [("C-1", "2024-04-01", "S-1", None, GOOD), ("C-2", "2024-04-02", "S-2", None, BAD), ("C-3", "2024-04-02", "S-1", None, BAD)]


class Stopped(Exception):
    pass


def _build(spark, folder, keep):
    tables = {
        "categories": [("CAT-1", "Made up")],
        "products": [("P-1", "Made up", "CAT-1", "2020-01-01", 10)],
        "stores": [("ST-1", "Made up", "City", "Country")],
        "sale_records": [row for row in SALES if keep(row)],
        "warranty_claims": [row for row in CLAIMS if keep(row)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/raw/{name}.parquet")
    lake = Lake(spark, f"{folder}/lake")
    refresh.refresh_lake(spark, RawTables(spark, f"{folder}/raw"), lake, skip_dq=True)
    return lake


def _contents(lake):
    tables = {"rejects": refresh.read_appended_silver(lake, refresh.REJECTS_TABLE)}
    tables |= {f"bronze {t}": df.drop(refresh.LOAD_PARTITION) for t, df in refresh.read_bronze(lake).items()}
    tables |= refresh.read_silver(lake).tables() | refresh.read_gold(lake).tables()
    return {name: (sorted(df.columns), Counter(tuple(sorted(r.asDict().items())) for r in df.collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def lakes(spark, tmp_path_factory):
    """A lake with both days, and what one without the faulty day holds."""
    whole = _build(spark, tmp_path_factory.mktemp("whole"), lambda row: True)
    good = _build(spark, tmp_path_factory.mktemp("good"), lambda row: row[-1] == GOOD)
    return whole, _contents(good)


def _copy(lake, folder):
    shutil.copytree(lake.root, f"{folder}/lake")
    return Lake(lake.spark, f"{folder}/lake")


def _removed(report):
    return {(r.layer, r.table_name): r.rows_removed for r in report.collect() if r.rows_removed}


def test_the_load_is_gone_and_repeating_changes_nothing(lakes, work_dir):
    whole, expected = lakes
    lake = _copy(whole, work_dir)
    assert _removed(rollback.roll_back_load(lake, dt.date(2023, 1, 1))) == {}
    removed = {("bronze", "sales"): 4, ("bronze", "warranty"): 2, ("silver", "sales"): 3, ("silver", "warranty"): 2, ("gold", "fact_sales"): 3}
    assert _removed(rollback.roll_back_load(lake, BAD.date())) == removed
    assert _contents(lake) == expected
    assert _removed(rollback.roll_back_load(lake, BAD.date())) == {}


@pytest.mark.parametrize(
    "step,call",
    [("write", 1), ("publish", 1), ("clear_partition", 2), ("rewrite", 1), ("finish_rewrite", "silver"), ("finish_rewrite", "bronze")],
)
def test_the_next_run_finishes_after_a_stop(lakes, work_dir, monkeypatch, step, call):
    whole, expected = lakes
    lake = _copy(whole, work_dir)
    original, calls = getattr(Lake, step), []

    def stop(self, *args, **kwargs):
        calls.append(args)
        staged_in_layer = args[0] == call and self._committed(self._staged(*args[:2]))
        if len(calls) == call or staged_in_layer:
            raise Stopped
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Lake, step, stop)
        with pytest.raises(Stopped):
            rollback.roll_back_load(lake, BAD.date())
    rollback.roll_back_load(lake, BAD.date())
    assert _contents(lake) == expected


def test_a_merged_batch_and_the_last_rows_can_go(spark, lakes, work_dir):
    lake = _copy(lakes[0], work_dir)
    batch = [("S-9", "05-03-2024", "ST-1", "P-1", 1, dt.datetime(2024, 5, 3))]
    claims = [("C-9", "2024-05-03", "S-2", None, dt.datetime(2024, 5, 3))]
    increments.merge_batch(
        lake, "b", spark.createDataFrame(batch, RAW_SCHEMAS["sale_records"]), spark.createDataFrame(claims, RAW_SCHEMAS["warranty_claims"])
    )
    rollback.roll_back_load(lake, BAD.date())
    flags = {r.sale_id: r.has_claim for r in refresh.read_fact(lake).collect()}
    assert flags == {"S-1": 1, "S-2": 1, "S-3": 0, "S-9": 0}  # S-2 keeps the flag of the batch's claim
    rollback.roll_back_load(lake, dt.date(2024, 5, 3))
    assert _contents(lake) == lakes[1]
    rollback.roll_back_load(lake, GOOD.date())
    assert refresh.read_fact(lake).count() == refresh.read_silver(lake).sales.count() == refresh.read_bronze(lake)["sales"].count() == 0


def test_a_batch_of_undated_sales_keeps_the_others(spark, lakes, work_dir):
    lake = _copy(lakes[0], work_dir)
    batch = spark.createDataFrame([("S-9", None, "ST-1", "P-1", 1, dt.datetime(2024, 5, 3))], RAW_SCHEMAS["sale_records"])
    increments.merge_batch(lake, "undated", batch, spark.createDataFrame([], RAW_SCHEMAS["warranty_claims"]))
    assert {r.sale_id for r in refresh.read_fact(lake).where("sale_date is null").collect()} == {"S-5", "S-9"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_the_report_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert assert_same(rollback.load_rollback(spark, folder), rollback.LOAD_ROLLBACK_SQL, folder) == 14
