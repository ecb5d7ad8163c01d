"""Headered CSV landing files.

Landing files are read with a declared schema, so there is no inference pass
over the data. Columns bind by header name: the header line is read first,
the declared fields are arranged in header order, and Spark verifies the
header against them (``enforceSchema=false``) while it parses typed values.
Files stay splittable (no multi-line records).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_LAYOUT,
    "timestampFormat": TIMESTAMP_LAYOUT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _header_fields(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.option("header", "false").options(
        **{k: v for k, v in CSV_OPTIONS.items() if k in ("encoding", "sep", "quote", "escape")}
    ).csv(path).limit(1).collect()
    if not first:
        return []
    return [v.strip() if v is not None else "" for v in first[0]]


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, optional: Collection[str] = ()
) -> DataFrame:
    """Read headered CSV files at ``path`` with ``schema``, binding columns by header name.

    Empty text reads as NULL; spaces and non-ASCII text are kept as written.
    Returns the columns in the declared order, then any others as text. Of the
    declared columns, files may lack only those in ``optional``. Without a
    schema, types are inferred, which costs an extra pass over the data.
    """
    if schema is None:
        return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)
    header = _header_fields(spark, path)
    declared = {f.name.lower(): f for f in schema.fields}
    missing = declared.keys() - {h.lower() for h in header}
    if missing - {name.lower() for name in optional}:
        raise ValueError(f"CSV header {header} lacks some of the declared columns {schema.fieldNames()}")
    extra = [T.StructField(h, T.StringType()) for h in header if h.lower() not in declared]
    kinds = {f.name.lower(): f.dataType for f in [*schema.fields, *extra]}
    in_file_order = T.StructType([T.StructField(h, kinds[h.lower()], True) for h in header])
    df = (
        spark.read.schema(in_file_order)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .csv(path)
    )
    by_lower = {c.lower(): c for c in df.columns}
    columns = []
    for f in [*(f for f in schema.fields if f.name.lower() not in missing), *extra]:
        c = F.col(by_lower[f.name.lower()])
        if isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit(""))
        columns.append(c.alias(f.name))
    return df.select(*columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV with CRLF line ends, NULL as an empty field."""
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("lineSep", "\r\n")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )
