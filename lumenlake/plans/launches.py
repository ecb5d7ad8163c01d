"""What product launches bring in, and what they take from older products.

For each launch, the units of older products of the same category are compared
over one window before it and one after, beside those of the other categories.

Each sale counts towards a range of launch dates, so it is turned into the few
dates at which it enters and leaves the two windows. Running totals of these
over the calendar then give the units for every launch, with one row per
category and day and no join between launches and sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.operators.joins import bounded_broadcast
from lumenlake.plans.retail import Silver, with_silver

DEFAULT_WINDOW = 90


def _units_of_older(dated: DataFrame, launches: DataFrame, window: int) -> DataFrame:
    """Units before and after each launch date, of products launched before both windows.

    One row per category and launch date, and one per launch date with a null
    category, which counts all categories together.
    """
    old_from = F.date_add("launch_date", window + 1)  # the first launch that sees this product as older
    sold = dated.where("launch_date is not null and category_id is not null")
    leaves_after = F.greatest(F.date_add("sale_date", 1), old_from)
    leaves_before = F.greatest(F.date_add("sale_date", window + 1), old_from)
    enters_after = F.greatest(F.date_add("sale_date", 1 - window), old_from)
    units = F.col("quantity").cast("long")
    nothing = F.lit(0).cast("long")

    def step(day, before, after):
        return F.struct(day.alias("day"), before.alias("before"), after.alias("after"))

    steps = F.array(
        step(enters_after, nothing, units), step(leaves_after, units, -units), step(leaves_before, -units, nothing)
    )
    changes = sold.select("category_id", F.inline(steps)).groupBy("category_id", "day").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    asked = launches.select("category_id", F.col("launch_date").alias("day"), nothing.alias("before"), nothing.alias("after"))
    both = F.explode(F.array("category_id", F.lit(None))).alias("category_id")
    days = changes.unionByName(asked).select(both, "day", "before", "after")
    days = days.groupBy("category_id", "day").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    so_far = Window.partitionBy("category_id").orderBy("day")
    return days.select("category_id", "day", *(F.sum(c).over(so_far).alias(c) for c in ("before", "after")))


def launch_effects(silver: Silver, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Units of each launched product and of older products around its launch.

    Launches count whose windows of ``window`` days before and after lie within
    the dated sales. ``impact`` is the change of the older products of the
    category beyond that of other categories, null where there is nothing to
    compare with.
    """
    products = silver.products.select("product_id", "category_id", "launch_date")
    first, last = silver.sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    launches = products.where("category_id is not null").where(
        (F.date_sub("launch_date", window) >= F.lit(first).cast("date"))
        & (F.date_add("launch_date", window - 1) <= F.lit(last).cast("date"))
    )
    # One row per product and day, however many sales there are.
    daily = silver.sales.where("sale_date is not null").groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("quantity"))
    dated = daily.join(bounded_broadcast(products), "product_id")
    in_after = F.col("sale_date").between(F.col("launch_date"), F.date_add("launch_date", window - 1))
    own = dated.where(in_after).groupBy("product_id").agg(F.sum("quantity").alias("own_units"))

    older = _units_of_older(dated, launches, window)
    same = older.where("category_id is not null").select(
        "category_id", F.col("day").alias("launch_date"), F.col("before").alias("older_before"), F.col("after").alias("older_after")
    )
    every = older.where("category_id is null").select(
        F.col("day").alias("launch_date"), F.col("before").alias("_before"), F.col("after").alias("_after")
    )
    compared = (
        launches.join(own, "product_id", "left")
        .join(same, ["category_id", "launch_date"])
        .join(every, "launch_date")
        .withColumn("other_before", F.col("_before") - F.col("older_before"))
        .withColumn("other_after", F.col("_after") - F.col("older_after"))
    )
    change = F.try_divide("older_after", "older_before") - F.try_divide("other_after", "other_before")
    return compared.select(
        "product_id",
        "category_id",
        "launch_date",
        F.coalesce("own_units", F.lit(0)).cast("long").alias("own_units"),
        "older_before",
        "older_after",
        "other_before",
        "other_after",
        change.alias("impact"),
    )


def launch_impact(spark: SparkSession, raw_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    return launch_effects(Silver.from_raw(spark, raw_dir), window)


# -- Reference SQL (DuckDB) ---------------------------------------------------------------------------

LAUNCH_IMPACT_SQL = with_silver(
    """SELECT product_id, category_id, launch_date, own_units, older_before, older_after, other_before, other_after,
       CASE WHEN older_before <> 0 AND other_before <> 0
            THEN older_after / older_before - other_after / other_before END AS impact
FROM (SELECT l.product_id, l.category_id, l.launch_date,
             CAST(coalesce(sum(d.units) FILTER (WHERE d.product_id = l.product_id AND d.sale_date >= l.launch_date), 0) AS BIGINT) AS own_units,
             CAST(coalesce(sum(d.units) FILTER (WHERE older AND same AND d.sale_date < l.launch_date), 0) AS BIGINT) AS older_before,
             CAST(coalesce(sum(d.units) FILTER (WHERE older AND same AND d.sale_date >= l.launch_date), 0) AS BIGINT) AS older_after,
             CAST(coalesce(sum(d.units) FILTER (WHERE older AND NOT same AND d.sale_date < l.launch_date), 0) AS BIGINT) AS other_before,
             CAST(coalesce(sum(d.units) FILTER (WHERE older AND NOT same AND d.sale_date >= l.launch_date), 0) AS BIGINT) AS other_after
      FROM launches l
      LEFT JOIN (SELECT l.product_id AS l_id, d.*, d.launched < l.launch_date - 90 AS older, d.category_id = l.category_id AS same
                 FROM launches l JOIN daily d ON d.sale_date BETWEEN l.launch_date - 90 AND l.launch_date + 89) d
      ON d.l_id = l.product_id
      GROUP BY 1, 2, 3)""",
    """daily AS (
    SELECT s.product_id, s.sale_date, p.category_id, p.launch_date AS launched, sum(s.quantity) AS units
    FROM silver_sales s JOIN silver_products p ON s.product_id = p.product_id
    WHERE s.sale_date IS NOT NULL GROUP BY ALL
), launches AS (
    SELECT product_id, category_id, launch_date FROM silver_products
    WHERE category_id IS NOT NULL AND launch_date - 90 >= (SELECT min(sale_date) FROM silver_sales)
      AND launch_date + 89 <= (SELECT max(sale_date) FROM silver_sales)
)""",
)
