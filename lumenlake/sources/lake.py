"""The layered lake: tables addressed as ``<root>/<prefix>/<layer>/<table>``.

The root is any Hadoop file-system URI (a plain path, ``file://``, or an
object-store scheme such as ``s3a://``); the table format is a separate
choice (``parquet`` by default, ``delta`` where the Delta Lake package is on
the classpath). Every write replaces the whole table and counts the rows it
wrote in the same pass (an observed metric, no second scan).

A Parquet table is complete only when its job committed, which the committer
marks with a ``_SUCCESS`` file. Reads refuse a table without that mark, so a
table left half written by a stopped run is never used as input; rerunning
the stage that writes it replaces it.

A table can also be rewritten from its own rows (``rewrite``). The new rows are
staged first; from then until they have replaced the old ones the table counts
as incomplete, and whoever writes to it next first finishes what was stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")
# Independent tables of one stage are written by this many concurrent Spark jobs.
PARALLEL_WRITES = 4
# Column of a staged rewrite with the number of files that the row's partition gets; 0 keeps them as staged.
FILE = "_file"
# How many partitions a task writes side by side. Only a task with more of them sorts its rows first.
OPEN_PARTITIONS = 100
# Folder name of the partition whose column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteTableError(RuntimeError):
    """A table is missing or was not completely written."""


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str
    prefix: str = ""
    fmt: str = "parquet"

    def path(self, layer: str, table: str) -> str:
        parts = [self.root.rstrip("/")]
        if self.prefix.strip("/"):
            parts.append(self.prefix.strip("/"))
        parts += [layer, table]
        return "/".join(parts)

    def raw_dir(self) -> str:
        """Where the landing files of this lake live: ``<root>/<prefix>/raw``."""
        return self.path("raw", "").rstrip("/")

    # -- file-system checks -------------------------------------------------

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def is_complete(self, layer: str, table: str) -> bool:
        """True when the table exists and its last write or rewrite ended."""
        return self._committed(self.path(layer, table)) and not self._committed(self._staged(layer, table))

    def is_stored(self, layer: str, table: str) -> bool:
        """True when the table is complete or a stopped rewrite of it can be finished."""
        return self._committed(self.path(layer, table)) or self._committed(self._staged(layer, table))

    def _committed(self, path: str) -> bool:
        return self._fs_exists(f"{path}/{'_delta_log' if self.fmt == 'delta' else '_SUCCESS'}")

    def _staged(self, layer: str, table: str) -> str:
        return self.path(layer, f"_staged_{table}")

    def file_sizes(self, layer: str, table: str) -> dict[str, list[int]]:
        """Sizes of a Parquet table's data files by partition folder (an empty name if it has none)."""
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.path(layer, table))
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        root = fs.makeQualified(base).toString()
        found, files = {}, fs.listFiles(base, True)
        while files.hasNext():
            file = files.next()
            name = file.getPath().toString().removeprefix(root).strip("/")
            if not any(part.startswith(("_", ".")) for part in name.split("/")):
                found.setdefault(name.rpartition("/")[0], []).append(file.getLen())
        return found

    # -- read and write -----------------------------------------------------

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.fmt).mode("overwrite")
        return writer.option("compression", "zstd") if self.fmt == "parquet" else writer

    @contextmanager
    def _open_partitions(self) -> Iterator[None]:
        """Let tasks write partitions side by side: sorting a task's rows by partition may spill all of them."""
        name, conf = "spark.sql.maxConcurrentOutputFileWriters", self.spark.conf
        if int(conf.get(name, "0")):
            yield
            return
        conf.set(name, str(OPEN_PARTITIONS))
        try:
            yield
        finally:
            conf.unset(name)

    def read(self, layer: str, table: str) -> DataFrame:
        if not self.is_complete(layer, table):
            raise IncompleteTableError(f"{self.path(layer, table)} is missing or incomplete")
        return self.spark.read.format(self.fmt).load(self.path(layer, table))

    def write(
        self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None
    ) -> int:
        """Replace ``<layer>/<table>`` with ``df`` and return the number of rows written."""
        self._forget_rewrite(layer, table)
        observation = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = self._writer(counted)
        if partition_by:
            with self._open_partitions():
                writer.partitionBy(*partition_by).save(self.path(layer, table))
        else:
            writer.save(self.path(layer, table))
        rows = int(observation.get["rows"])
        if partition_by and not rows and self.fmt == "parquet":
            # Without rows there is no partition and so no file; an unpartitioned
            # write leaves one that holds the schema, and the table can be read.
            df.limit(0).write.format(self.fmt).mode("overwrite").save(self.path(layer, table))
        return rows

    def publish(self, df: DataFrame, layer: str, table: str, partition_by: list[str]) -> None:
        """Replace the partitions that ``df`` has rows for; the table's others stay, and a new table is made."""
        self.finish_rewrite(layer, table, partition_by)
        if not self.is_complete(layer, table):
            self.write(self.spark.createDataFrame([], df.schema), layer, table, partition_by)
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        with self._open_partitions():
            writer.partitionBy(*partition_by).save(self.path(layer, table))

    def rewrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None, files: Column | None = None) -> None:
        """Replace a table, or the partitions that ``df`` has rows for, with rows made from the table itself.

        Without rows the whole table is emptied. ``files`` is the number of files that a row's partition is merged into,
        one or more and the same for all its rows; without it, files stay as the tasks write them.
        """
        writer = self._writer(df.withColumn(FILE, files.cast("int") if files is not None else F.lit(0)))
        if partition_by and not df.isEmpty():
            writer = writer.partitionBy(*partition_by)
        with self._open_partitions():
            writer.save(self._staged(layer, table))
        self.finish_rewrite(layer, table, partition_by)

    def finish_rewrite(self, layer: str, table: str, partition_by: list[str] | None = None) -> None:
        """Put staged rows in their place, if a rewrite has staged any. No row is shuffled: files are copied or merged."""
        if not self._committed(self._staged(layer, table)):
            return
        staged = self.spark.read.format(self.fmt).load(self._staged(layer, table))
        if staged.columns != [FILE]:  # the other columns go once the rows are in place
            by = [] if staged.isEmpty() else partition_by or []
            writer = self._writer(self._merged(staged, by).drop(FILE))
            if by:
                writer = writer.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
            with self._open_partitions():
                writer.save(self.path(layer, table))
        self._forget_rewrite(layer, table)

    def _merged(self, staged: DataFrame, by: list[str]) -> DataFrame:
        """Staged rows, those of each partition (a load or month, so there are few) in as many tasks as it gets files."""
        parts = []
        for *values, files in staged.select(*by, FILE).distinct().collect():
            if not files:
                return staged
            own = [F.col(column).eqNullSafe(F.lit(value)) for column, value in zip(by, values, strict=True)]
            parts.append(staged.where(reduce(Column.__and__, own, F.col(FILE) == files)).coalesce(files))
        return reduce(DataFrame.union, parts) if parts else staged

    def _forget_rewrite(self, layer: str, table: str) -> None:
        """Empty the staging folder of a rewrite, then remove what is left of it."""
        path = self._staged(layer, table)
        if self._committed(path):
            nothing = self.spark.createDataFrame([], f"{FILE} int")
            nothing.write.format(self.fmt).mode("overwrite").save(path)
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def clear_partition(self, layer: str, table: str, column: str, value: str | None) -> None:
        """Leave the partition ``column=value`` of a table, or that of null, without rows."""
        none = self.read(layer, table).limit(0)
        if self.fmt == "delta":
            rows = f"{column} is null" if value is None else f"{column} = '{value}'"
            none.write.format(self.fmt).mode("overwrite").option("replaceWhere", rows).save(self.path(layer, table))
        else:
            folder = f"{column}={NULL_PARTITION if value is None else value}"
            none.drop(column).write.format(self.fmt).mode("overwrite").save(f"{self.path(layer, table)}/{folder}")

    def write_all(
        self,
        tables: dict[tuple[str, str], DataFrame],
        partition_by: dict[tuple[str, str], list[str]] | None = None,
    ) -> dict[tuple[str, str], int]:
        """Write independent tables concurrently; ``(layer, table) -> rows written``.

        Each table is its own Spark job, submitted from its own thread, so
        small tables do not wait on each other. Every write still replaces
        its table whole; the first failure is raised after all writes end.
        """
        partition_by = partition_by or {}
        if len(tables) <= 1:
            return {key: self.write(df, *key, partition_by.get(key)) for key, df in tables.items()}
        with self._open_partitions(), ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(tables))) as pool:
            futures = {key: pool.submit(self.write, df, *key, partition_by.get(key)) for key, df in tables.items()}
            return {key: future.result() for key, future in futures.items()}
