"""Comparing two builds of the lake row by row, before one replaces the other.

Two builds mostly agree. So the rows of large tables are first summed up by
product and month: a group with the same sums in both builds has the same rows,
and only the rows of other groups are moved and compared. They are counted once
per build and content, so equal rows cancel out, repeats included, and no join
is needed. What remains is written for review and counted from there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.joins import lookup
from lumenlake.plans.refresh import LOAD_PARTITION, read_bronze, read_gold, read_silver
from lumenlake.plans.retail import GOLD_KEYS, SILVER_KEYS, Star
from lumenlake.sources.lake import PARALLEL_WRITES, Lake

DIFF_SCHEMA = (
    "layer string, table_name string, old_rows bigint, new_rows bigint, added_rows bigint, removed_rows bigint, changed_ids bigint"
)
# Columns of the written differences: how many more copies of a row the new and the old build have.
ADDED, REMOVED = "_added", "_removed"
# Columns that tell the groups of a large table: dates by their month, and ids. Groups are numbered up to GROUPS.
GROUP_DATES, GROUP_IDS = ("loaded_at", "sale_date"), ("product_id",)
GROUPS = 1 << 19
GOLD_IDS = {"dim_category": "category_id", "dim_product": "product_id", "dim_store": "store_id", "fact_sales": "sale_id"}


def fact_with_natural_ids(star: Star) -> DataFrame:
    """The fact with the ids of its store, product and category in place of their surrogate keys."""
    fact = star.fact_sales
    for name, key in GOLD_KEYS.items():
        dim = star.dimensions()[name].select(key, GOLD_IDS[name])
        fact = lookup(fact, dim, key, [GOLD_IDS[name]], star.small[name]).drop(key)
    return fact


def comparable_tables(lake: Lake) -> dict[tuple[str, str], tuple[DataFrame, str]]:
    """Each table's rows without storage columns and surrogate keys, and the name of its id."""
    star = read_gold(lake)
    tables = {("bronze", t): (df.drop(LOAD_PARTITION), SILVER_KEYS[t]) for t, df in read_bronze(lake).items()}
    tables |= {("silver", t): (df, SILVER_KEYS[t]) for t, df in read_silver(lake).tables().items()}
    tables |= {("gold", t): (df.drop(GOLD_KEYS[t]), GOLD_IDS[t]) for t, df in star.dimensions().items()}
    tables[("gold", "fact_sales")] = (fact_with_natural_ids(star), "sale_id")
    return tables


def _row_digests(columns: list[Column]) -> list[Column]:
    """Four 32-bit numbers, 128 bits in all, that depend on every value of a row and on which ones are null."""
    nulls = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    hashes = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]
    return [half for h in hashes for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]


def in_differing_groups(sides: DataFrame) -> DataFrame:
    """The rows of both builds, told apart by the sign in ADDED, without groups that have the same rows in both.

    All copies of a row are in one group, so leaving out equal groups changes no
    difference. Sums are made map-side; the differing groups are at most GROUPS numbers.
    """
    found = {c.lower(): F.col(f"`{c}`") for c in sides.columns if c != ADDED}
    dates = [F.trunc(found[c], "month") for c in GROUP_DATES if c in found and dict(sides.dtypes)[sides.select(found[c]).columns[0]] != "string"]
    if not dates:
        return sides
    group = F.pmod(F.xxhash64(*dates, *(found[c] for c in GROUP_IDS if c in found)), F.lit(GROUPS)).cast("int")
    grouped = sides.withColumn("_group", group)
    sums = [F.sum(F.col(ADDED) * digest).alias(f"_sum{i}") for i, digest in enumerate(_row_digests(list(found.values())))]
    totals = grouped.groupBy("_group").agg(F.sum(ADDED).alias("_rows"), *sums)
    differing = totals.where(reduce(Column.__or__, (F.col(c) != 0 for c in totals.columns[1:]))).select("_group")
    return grouped.join(F.broadcast(differing), "_group", "left_semi").drop("_group")


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one side has more copies of, with the surplus in ADDED or REMOVED.

    A column that only one side has counts as null on the other.
    """
    sides = old.withColumn(ADDED, F.lit(-1)).unionByName(new.withColumn(ADDED, F.lit(1)), allowMissingColumns=True)
    columns = [F.col(f"`{c}`") for c in sides.columns if c != ADDED]
    surplus = in_differing_groups(sides).groupBy(*columns).agg(F.sum(ADDED).alias(ADDED)).where(F.col(ADDED) != 0)
    return surplus.withColumn(REMOVED, F.greatest(-F.col(ADDED), F.lit(0))).withColumn(ADDED, F.greatest(ADDED, F.lit(0)))


def compare_builds(old: Lake, new: Lake, review: Lake) -> DataFrame:
    """Write the differing rows of every table to ``review`` and return their numbers per table.

    ``changed_ids`` counts ids with both an added and a removed row. Neither
    lake is written to, and ``review`` must lie apart from both.
    """
    if review.path("", "") in (old.path("", ""), new.path("", "")):
        raise ValueError("the differences need a folder of their own")
    before, after = comparable_tables(old), comparable_tables(new)

    def compare(table: tuple[str, str]) -> tuple:
        (old_rows, key), (new_rows, _) = before[table], after[table]
        review.write(row_differences(old_rows, new_rows), *table)
        by_id = review.read(*table).groupBy(key).agg(F.sum(ADDED).alias(ADDED), F.sum(REMOVED).alias(REMOVED))
        both = F.col(key).isNotNull() & (F.col(ADDED) > 0) & (F.col(REMOVED) > 0)
        added, removed, changed = by_id.agg(F.sum(ADDED), F.sum(REMOVED), F.count_if(both)).first()
        return (*table, old_rows.count(), new_rows.count(), added or 0, removed or 0, changed)

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        return new.spark.createDataFrame(list(pool.map(compare, before)), DIFF_SCHEMA)
