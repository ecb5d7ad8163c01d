"""Stores that are probably one store, entered under several ids with differently spelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.operators.groups import linked_groups, similar_texts

MAX_EDITS = 2


def plain_text(column: str) -> Column:
    """Text for comparison: lower case, no outer white space, one space for each inner run of it."""
    return F.lower(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))


def probable_duplicates(stores: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every store that has a probable duplicate, with the smallest store id of its group.

    Two stores are linked if their city and country are equal (NULL only to
    NULL) and their names differ by at most ``max_edits`` inserted, deleted or
    replaced characters, whatever their case and spaces; links of links count
    too. A store without a name is linked to none. The comparison is between
    names, not stores, so many copies of one name cost no more than two.
    """
    place = F.to_json(F.struct(plain_text("city").alias("city"), plain_text("country").alias("country")))
    named = stores.withColumns({"_place": place, "_name": plain_text("store_name")}).where("_name is not null")
    named = named.withColumn("_node", F.to_json(F.struct("_place", "_name")))

    def node(name: str) -> Column:
        return F.to_json(F.struct(F.col("within").alias("_place"), F.col(name).alias("_name")))

    links = similar_texts(named, "_name", "_place", max_edits).select(node("a").alias("a"), node("b").alias("b"))
    labels = linked_groups(links).select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    grouped = named.join(labels, "_node", "left").withColumn("_label", F.coalesce("_label", "_node"))
    groups = grouped.groupBy("_label").agg(F.min("store_id").alias("group_id"), F.count(F.lit(1)).alias("_stores"))
    members = grouped.join(groups.where("_stores > 1"), "_label")
    return members.select("group_id", "store_id", "store_name", "city", "country")
