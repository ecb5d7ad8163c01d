"""Generated inputs checked against plain-Python versions of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumenlake.functions.dates import parse_day_first, parse_iso
from lumenlake.operators.dedupe import ascending_nulls_last, keep_first_per_key

FEW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _python_day_first(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    except ValueError:
        return None


def _python_iso(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


day = st.integers(0, 32).map(lambda d: f"{d:02d}")
month = st.integers(0, 13).map(lambda m: f"{m:02d}")
year = st.integers(1900, 2100).map(str)
near_dates = st.one_of(
    st.tuples(day, month, year).map(lambda t: "-".join(t)),
    st.tuples(day, month, year).map(lambda t: " " + "-".join(t)),
    st.tuples(day, month, year).map(lambda t: "/".join(t)),
    st.tuples(year, month, day).map(lambda t: "-".join(t)),
    st.text(alphabet="0123456789- /:", max_size=12),
    st.none(),
)


@FEW
@given(st.lists(near_dates, min_size=1, max_size=300))
def test_date_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_day_first("t").alias("d"), parse_iso("t").alias("i")).collect()
    for r in rows:
        assert r.d == _python_day_first(r.t), r.t
        assert r.i == _python_iso(r.t), r.t


names = st.one_of(st.none(), st.sampled_from(["a", "B", "b ", "Z", "ä", "", "a"]))


@FEW
@given(st.lists(st.tuples(st.sampled_from(["K1", "K2", "k1", None]), names, st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=60))
def test_keep_first_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, name string, price int")
    got = sorted(map(tuple, keep_first_per_key(df.where(F.col("k").isNotNull()), ["k"], ascending_nulls_last(["name", "price"])).collect()), key=repr)

    def order(row):
        _, name, price = row
        return (name is None, name.encode() if name is not None else b"", price is None, price or 0)

    want = {}
    for row in rows:
        if row[0] is None:
            continue
        if row[0] not in want or order(row) < order(want[row[0]]):
            want[row[0]] = row
    assert got == sorted(want.values(), key=repr)
