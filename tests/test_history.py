"""Product versions and historic prices against plain Python, and repeated, corrected and stopped merges."""

import datetime as dt

import pytest

from lumenlake.operators import joins
from lumenlake.plans import history
from lumenlake.sources.lake import IncompleteTableError, Lake

PRODUCTS = "product_id string, product_name string, price bigint"
DAYS = [dt.date(2021, 1, 1), dt.date(2021, 6, 1), dt.date(2022, 1, 1)]
# Made-up snapshots: B changes its price, C comes late and goes again, D has no values, E pauses.
SNAPSHOTS = [
    [("A", "a", 1), ("B", "b", 5), ("D", None, None), ("E", "e", 2)],
    [("A", "a", 1), ("B", "b", 6), ("C", "c", None), ("D", None, None)],
    [("A", "a", 1), ("B", "b", 5), ("D", None, 0), ("E", "e", 2)],
]
A_OPEN = ("A", "a", 1, DAYS[0], None)
EXPECTED = {
    A_OPEN,
    ("B", "b", 5, DAYS[0], DAYS[1]),
    ("B", "b", 6, DAYS[1], DAYS[2]),
    ("B", "b", 5, DAYS[2], None),
    ("C", "c", None, DAYS[1], DAYS[2]),
    ("D", None, None, DAYS[0], DAYS[2]),
    ("D", None, 0, DAYS[2], None),
    ("E", "e", 2, DAYS[0], DAYS[1]),
    ("E", "e", 2, DAYS[2], None),
}


@pytest.fixture()
def lake(spark, work_dir):
    return Lake(spark, work_dir)


def merge(lake, i, rows=None):
    history.merge_snapshot(lake, lake.spark.createDataFrame(SNAPSHOTS[i] if rows is None else rows, PRODUCTS), DAYS[i])


def stored(lake):
    rows = [tuple(r) for r in history.read_history(lake).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_versions_have_their_time_and_merging_again_changes_nothing(lake):
    for i in range(3):
        merge(lake, i)
    assert stored(lake) == EXPECTED
    merge(lake, 2)
    assert stored(lake) == EXPECTED
    with pytest.raises(history.SnapshotOrderError):
        merge(lake, 1)


def test_a_corrected_snapshot_replaces_the_newest(lake):
    merge(lake, 0)
    merge(lake, 1, [("A", "wrong", 9)])
    merge(lake, 1)
    merge(lake, 2)
    assert stored(lake) == EXPECTED


def test_an_empty_snapshot_ends_all_versions(lake):
    merge(lake, 0, [("A", "a", 1)])
    merge(lake, 1, [])
    assert stored(lake) == {("A", "a", 1, DAYS[0], DAYS[1])}
    merge(lake, 2, [("A", "a", 1)])
    assert stored(lake) == {("A", "a", 1, DAYS[0], DAYS[1]), ("A", "a", 1, DAYS[2], None)}


def test_a_new_column_starts_versions_only_where_it_has_values(lake):
    merge(lake, 0, [("A", "a", 1), ("B", "b", 2)])
    wider = lake.spark.createDataFrame([("A", "a", 1, None), ("B", "b", 2, "red")], f"{PRODUCTS}, colour string")
    history.merge_snapshot(lake, wider, DAYS[1])
    found = {(r.product_id, r.colour, r.valid_from, r.valid_to) for r in history.read_history(lake).collect()}
    assert found == {("A", None, DAYS[0], None), ("B", None, DAYS[0], DAYS[1]), ("B", "red", DAYS[1], None)}


def test_a_stopped_merge_is_finished_by_the_next(lake, monkeypatch):
    merge(lake, 0)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Lake, "finish_rewrite", lambda self, *args: None if not self._committed(self._staged(*args[:2])) else stop())
        with pytest.raises(KeyboardInterrupt):
            merge(lake, 1)
    with pytest.raises(IncompleteTableError):
        history.read_history(lake)
    merge(lake, 1)
    merge(lake, 2)
    assert stored(lake) == EXPECTED


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_sales_are_valued_at_the_price_of_their_day(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", broadcast_rows)
    versions = spark.createDataFrame(sorted(EXPECTED, key=repr), f"{PRODUCTS}, valid_from date, valid_to date")
    days = [None, dt.date(2020, 12, 31), DAYS[0], dt.date(2021, 5, 31), DAYS[1], DAYS[2], dt.date(2030, 1, 1)]
    # Most sales are of one product, and some rows are repeated.
    sales = [(f"S-{i}", days[i % 7], ("A", "B", "B", "B", "C", "D", "E", "unknown", None)[i % 9], i % 4 + 1) for i in range(300)]
    sales += sales[:20]
    table = spark.createDataFrame(sales, "sale_id string, sale_date date, product_id string, quantity int").repartition(6)

    def expected(sale_id, day, product, quantity):
        own = [v for v in EXPECTED if v[0] == product]
        valid = [p for _, _, p, start, end in own if day and start <= day and (end is None or day < end)]
        price = valid[0] if valid else None
        current = next((p for _, _, p, _, end in own if end is None), None)
        return (sale_id, day, product, quantity, price, *(None if p is None else quantity * p for p in (price, current)))

    found = history.sales_at_historic_prices(table, versions).collect()
    assert sorted(map(tuple, found), key=repr) == sorted((expected(*sale) for sale in sales), key=repr)
