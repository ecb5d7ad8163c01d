"""Raw landing tables.

The five raw tables of the retail chain, as the landing job receives them.
They live in one folder, one Parquet table per entity, under their landing
names. Bronze keeps the same rows under shorter table names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bronze table name -> raw landing table name.
BRONZE_TO_RAW = {
    "category": "categories",
    "products": "products",
    "stores": "stores",
    "sales": "sale_records",
    "warranty": "warranty_claims",
}

# Declared raw schemas, in landing column order and header case.
RAW_SCHEMAS = {
    "categories": T.StructType(
        [T.StructField("category_id", T.StringType()), T.StructField("category_name", T.StringType())]
    ),
    "products": T.StructType(
        [
            T.StructField("Product_ID", T.StringType()),
            T.StructField("Product_Name", T.StringType()),
            T.StructField("Category_ID", T.StringType()),
            T.StructField("Launch_Date", T.StringType()),
            T.StructField("Price", T.IntegerType()),
        ]
    ),
    "stores": T.StructType(
        [
            T.StructField("Store_ID", T.StringType()),
            T.StructField("Store_Name", T.StringType()),
            T.StructField("City", T.StringType()),
            T.StructField("Country", T.StringType()),
        ]
    ),
    "sale_records": T.StructType(
        [
            T.StructField("Sale_ID", T.StringType()),
            T.StructField("Sale_Date", T.StringType()),
            T.StructField("Store_ID", T.StringType()),
            T.StructField("Product_ID", T.StringType()),
            T.StructField("Quantity", T.IntegerType()),
            T.StructField("Loaded_At", T.TimestampNTZType()),
        ]
    ),
    "warranty_claims": T.StructType(
        [
            T.StructField("Claim_ID", T.StringType()),
            T.StructField("Claim_Date", T.StringType()),
            T.StructField("Sale_ID", T.StringType()),
            T.StructField("Repair_Status", T.StringType()),
            T.StructField("Loaded_At", T.TimestampNTZType()),
        ]
    ),
}

# Columns that a landing table may lack.
OPTIONAL_COLUMNS = ("Loaded_At", "Repair_Status")


class RawTables:
    """The five raw tables of one landing folder, read lazily.

    ``fmt`` is ``parquet`` (one ``<name>.parquet`` table per entity) or ``csv``
    (one headered ``<name>.csv`` file or folder per entity, read with the
    declared raw schemas). ``file_names`` maps a raw table name to another
    file stem when the landing files are named differently.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, fmt: str = "parquet", file_names: dict[str, str] | None = None
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt
        self.file_names = file_names or {}

    def path(self, raw_name: str) -> str:
        stem = self.file_names.get(raw_name, raw_name)
        return f"{self.raw_dir.rstrip('/')}/{stem}.{self.fmt}"

    def landed(self, raw_name: str) -> DataFrame:
        """A table with exactly the columns that have landed."""
        if self.fmt == "csv":
            from lumenlake.sources.csv_files import read_csv

            return read_csv(self.spark, self.path(raw_name), RAW_SCHEMAS[raw_name], OPTIONAL_COLUMNS)
        return self.spark.read.format(self.fmt).load(self.path(raw_name))

    def table(self, raw_name: str) -> DataFrame:
        """A table with all declared columns; optional ones that it lacks are NULL."""
        df = self.landed(raw_name)
        present = {c.lower() for c in df.columns}
        absent = [f for f in RAW_SCHEMAS[raw_name] if f.name in OPTIONAL_COLUMNS and f.name.lower() not in present]
        return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent}) if absent else df

    def categories(self) -> DataFrame:
        return self.table("categories")

    def products(self) -> DataFrame:
        return self.table("products")

    def stores(self) -> DataFrame:
        return self.table("stores")

    def sale_records(self) -> DataFrame:
        return self.table("sale_records")

    def warranty_claims(self) -> DataFrame:
        return self.table("warranty_claims")

    def bronze_loaders(self) -> dict[str, Callable[[], DataFrame]]:
        """Bronze name -> loader of the raw rows that Bronze holds unchanged."""
        return {bronze: (lambda raw=raw: self.table(raw)) for bronze, raw in BRONZE_TO_RAW.items()}

    def exists(self, raw_name: str) -> bool:
        """Whether the table is there, on whichever file system Spark reads the path from."""
        path = self.path(raw_name)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)
