"""Stored load profiles against exact figures, and new loads profiled without the old ones."""

import datetime as dt

from lumenlake.plans import load_profiles
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RawTables


def check(found, rows, table):
    """Compare the profiles with exact counts over ``rows``, held as dictionaries."""
    months = sorted({r["Loaded_At"].date().replace(day=1) for r in rows})
    assert sorted({r.load_month for r in found if r.table_name == table}) == months
    for r in (r for r in found if r.table_name == table):
        def values(to_date):
            return [x[r.column_name] for x in rows if (m := x["Loaded_At"].date().replace(day=1)) == r.load_month or to_date and m < r.load_month]

        own = values(False)
        known = [v for v in own if v is not None]
        assert (r.rows, r.nulls) == (len(own), len(own) - len(known))
        assert (r.min_value, r.max_value) == ((str(min(known)), str(max(known))) if known else (None, None))
        for estimate, exact in ((r.distinct_values, set(known)), (r.distinct_to_date, set(values(True)) - {None})):
            allowed = 0 if len(exact) < 100 else 0.05 * len(exact)
            assert abs(estimate - len(exact)) <= allowed, (r, len(exact))


def test_profiles_equal_exact_figures(spark, small_dir):
    found, raw = load_profiles.profile_by_load(spark, small_dir).collect(), RawTables(spark, small_dir)
    for table, rows in (("sales", raw.sale_records()), ("warranty", raw.warranty_claims())):
        check(found, [r.asDict() for r in rows.collect()], table)


def test_a_new_load_needs_no_old_rows(spark, small_dir, work_dir):
    lake, sales = Lake(spark, work_dir), RawTables(spark, small_dir).sale_records()
    cutoff = dt.datetime(2023, 5, 10)
    early, rest = sales.where(f"Loaded_At < '{cutoff}'"), sales.where("Loaded_At >= '2023-05-01'")
    load_profiles.add_load_profiles(lake, "sales", early)
    before = {tuple(r) for r in load_profiles.load_profiles(lake).where("load_month < '2023-05-01'").collect()}
    load_profiles.add_load_profiles(lake, "sales", rest)  # the older rows are not even given
    found = load_profiles.load_profiles(lake).collect()
    check(found, [r.asDict() for r in sales.collect()], "sales")
    assert before <= {tuple(r) for r in found}
