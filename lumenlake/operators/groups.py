"""Groups of linked values, and links between texts that are nearly alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.session import ensure_checkpoint_dir, shared_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every value in the columns ``a`` and ``b``; connected ones share a label.

    Each round folds every node into that neighbour, or itself, which comes
    first in a random order, and keeps the links between what remains. The order
    is new in each round, so even a long chain shrinks by a constant share per
    round. The first neighbour is found by aggregation before any join.
    """
    ensure_checkpoint_dir(links.sparkSession, shared_dir(links.sparkSession))
    links = links.select("a", "b").where("a <> b").checkpoint()
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    turn = 0
    while not links.isEmpty():
        turn += 1

        def place(column: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), column).alias("place"), F.col(column).alias("label"))

        ends = links.union(links.select("b", "a"))
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min(place("b")).alias("first"))
        folded = first.select("node", F.least("first", place("node"))["label"].alias("label")).checkpoint()
        if turn == 1:
            labels = folded
        else:
            moved = folded.select(F.col("node").alias("label"), F.col("label").alias("moved"))
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("moved", "label").alias("label")).checkpoint()
        to_a = folded.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        to_b = folded.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        remaining = links.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
        pairs = remaining.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = pairs.distinct().checkpoint()
    return labels


def similar_texts(texts: DataFrame, text: str, within: str, edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different texts of the same ``within`` value at most ``edits`` edits apart.

    A text is cut into ``edits`` + 1 pieces. Of two texts that are near enough,
    the longer one has a piece of the shorter one unchanged, moved by at most
    ``edits`` places. So only texts that share a piece are compared, not all.
    """
    pieces = edits + 1
    distinct = texts.select(F.col(within).alias("within"), F.col(text).alias("text")).distinct()
    distinct = distinct.withColumn("length", F.length("text"))

    def start(length: Column, piece: Column) -> Column:
        return F.floor(length * piece / pieces)

    def key(length: Column, piece: Column, shift: Column) -> Column:
        first, last = start(length, piece), start(length, piece + 1)
        part = F.substring(F.col("text"), (first + shift + 1).cast("int"), (last - first).cast("int"))
        return F.struct(length.cast("int").alias("length"), piece.cast("int").alias("piece"), part.alias("part"))

    numbers = F.sequence(F.lit(0), F.lit(edits))
    own = F.transform(numbers, lambda piece: key(F.col("length"), piece, F.lit(0)))
    known = distinct.select("within", F.col("text").alias("b"), F.explode(own).alias("key"))

    shifts = F.sequence(F.lit(-edits), F.lit(edits))
    shorter = F.transform(numbers, lambda less: F.col("length") - less)
    probes = F.flatten(
        F.transform(
            F.filter(shorter, lambda length: length >= 0),
            lambda length: F.flatten(
                F.transform(
                    numbers,
                    lambda piece: F.transform(
                        F.filter(shifts, lambda shift: start(length, piece) + shift >= 0), lambda shift: key(length, piece, shift)
                    ),
                )
            ),
        )
    )
    asked = distinct.select("within", F.col("text").alias("a"), F.explode(F.array_distinct(probes)).alias("key"))
    near = asked.join(known, ["within", "key"]).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "within")
    return near.distinct().where(F.levenshtein("a", "b", edits) >= 0)
