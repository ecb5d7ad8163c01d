"""Compaction: a lake grown by many small loads, rewritten into few large files.

Only partitions that have two files which together are smaller than half of the
target size are rewritten, so a second run finds nothing to do. Rows never
change. A stopped run leaves the table that it was replacing marked as
incomplete; the next run, or the next write to the table, finishes it.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.plans.refresh import FACT_PARTITION, GOLD_TABLES, LOAD_PARTITION, REJECTS_TABLE, SILVER_TABLES
from lumenlake.sources.lake import NULL_PARTITION, Lake
from lumenlake.sources.raw import BRONZE_TO_RAW

TARGET_BYTES = 128 * 1024 * 1024
TABLES = [
    *(("bronze", table) for table in BRONZE_TO_RAW),
    *(("silver", table) for table in SILVER_TABLES),
    *(("gold", table) for table in GOLD_TABLES),
]
PARTITIONS = {
    ("silver", "sales"): LOAD_PARTITION,
    ("silver", "warranty"): LOAD_PARTITION,
    ("silver", REJECTS_TABLE): LOAD_PARTITION,
    ("bronze", "sales_loads"): LOAD_PARTITION,
    ("bronze", "warranty_loads"): LOAD_PARTITION,
    ("gold", "fact_sales"): FACT_PARTITION,
}
COMPACTION_SCHEMA = "layer string, table_name string, row_count bigint, files_before bigint, files_after bigint"


def files_wanted(sizes: list[int], target_bytes: int) -> int | None:
    """How many files a partition should have, or None if it is well as it is."""
    smallest = sorted(sizes)[:2]
    if len(smallest) < 2 or sum(smallest) >= target_bytes / 2:
        return None
    return max(1, round(sum(sizes) / target_bytes))


def _value(folder: str) -> str:
    """The partition value in a folder's name; null and no partition give an empty text."""
    value = unquote(folder.partition("=")[2])
    return "" if value == NULL_PARTITION else value


def compact_table(lake: Lake, layer: str, table: str, target_bytes: int = TARGET_BYTES) -> tuple[int, int]:
    """Merge the small files of one table; returns its number of data files before and after."""
    column = PARTITIONS.get((layer, table))
    by = [column] if column else None
    lake.finish_rewrite(layer, table, by)
    sizes = lake.file_sizes(layer, table)
    before = sum(map(len, sizes.values()))
    while wanted := {p: n for p, s in sizes.items() if (n := files_wanted(s, target_bytes)) is not None}:
        rows = lake.read(layer, table)
        if rows.isEmpty():
            lake.write(lake.spark.createDataFrame([], rows.schema), layer, table)
        else:
            # One entry per load or month, so the map is small.
            numbers = F.create_map(*(F.lit(x) for folder, n in wanted.items() for x in (_value(folder), n)))
            value = F.coalesce(F.col(column).cast("string"), F.lit("")) if column else F.lit("")
            files = F.try_element_at(numbers, value)
            lake.rewrite(rows.where(files.isNotNull()), layer, table, by, files)
        earlier, sizes = sizes, lake.file_sizes(layer, table)
        if sum(map(len, sizes.values())) >= sum(map(len, earlier.values())):
            break  # merging more would not lower the number of files
    return before, sum(map(len, sizes.values()))


def compact_lake(
    lake: Lake, target_bytes: int = TARGET_BYTES, tables: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Compact the given tables, by default all of the three layers; rows and data files per table.

    Works on Parquet tables; transactional formats have a compaction of their own.
    """
    if lake.fmt != "parquet":
        raise ValueError(f"tables in format {lake.fmt} are compacted by that format's own command")
    tables = tables or TABLES
    files = [(*table, *compact_table(lake, *table, target_bytes)) for table in tables]
    counts = [
        lake.read(layer, table).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name")).groupBy("layer", "table_name").count()
        for layer, table in tables
    ]
    rows = {(r["layer"], r["table_name"]): r["count"] for r in reduce(DataFrame.unionByName, counts).collect()}
    report = [(layer, table, rows.get((layer, table), 0), before, after) for layer, table, before, after in files]
    return lake.spark.createDataFrame(report, COMPACTION_SCHEMA)
