"""A quick look at a table: the first rows in key order, long text cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.functions.text import as_text, cut
from lumenlake.plans import retail

DEFAULT_ROWS = 3
DEFAULT_WIDTH = 40


def preview(df: DataFrame, key: str, n: int = DEFAULT_ROWS, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (code-point order), every value as text.

    Sort and limit plan as a top-n per partition (``TakeOrderedAndProject``),
    so only n rows per partition move.
    """
    rendered = [cut(as_text(F.col(f.name), f.dataType), width).alias(f.name) for f in df.schema.fields]
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n).select(*rendered)


def preview_rows(spark: SparkSession, raw_dir: str, n: int = DEFAULT_ROWS, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Preview of the cleaned products."""
    return preview(retail.silver_products(spark, raw_dir), "product_id", n, width)


PREVIEW_ROWS_SQL = retail.with_silver(
    f"""SELECT substr(product_id, 1, {DEFAULT_WIDTH}) AS product_id,
       substr(product_name, 1, {DEFAULT_WIDTH}) AS product_name,
       substr(category_id, 1, {DEFAULT_WIDTH}) AS category_id,
       substr(strftime(launch_date, '%Y-%m-%d'), 1, {DEFAULT_WIDTH}) AS launch_date,
       substr(CAST(price AS VARCHAR), 1, {DEFAULT_WIDTH}) AS price
FROM silver_products ORDER BY silver_products.product_id LIMIT {DEFAULT_ROWS}"""
)
