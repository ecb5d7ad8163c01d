"""Small table helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.session import ensure_checkpoint_dir, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, shared_dir(spark))
    return df.checkpoint()


def unused_name(taken: Iterable[str], name: str) -> str:
    """``name``, lengthened until no column in ``taken`` has it in any letter case."""
    lower = {column.lower() for column in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def text_sample(rows: DataFrame, text: str, groups: Sequence[str], size: int) -> DataFrame:
    """In each group, the distinct texts with the ``size`` smallest hashes: the same ones in every run.

    The hashes are ranked first, without their texts. The last one of each group
    then goes to where the texts are read, so only the texts that belong to the
    sample are ever shuffled. The result has ``groups`` and ``text``.
    """
    hashed = rows.select(*groups, F.col(text), F.xxhash64(text).alias("_hash"))
    ranked = hashed.select(*groups, "_hash").distinct()
    place = F.row_number().over(Window.partitionBy(*groups).orderBy("_hash"))
    last = ranked.withColumn("_place", place).where(F.col("_place") <= size).groupBy(*groups).agg(F.max("_hash").alias("_last"))
    chosen = hashed.join(F.broadcast(last), list(groups)).where("_hash <= _last")  # a row per group
    return chosen.groupBy(*groups, "_hash").agg(F.min(text).alias(text)).drop("_hash")


def label_sample(known: DataFrame, labels: Sequence[str], size: int, doc_id: str) -> DataFrame:
    """About ``size`` ids of every combination of labels, all of them if there are fewer, chosen by their hash.

    ``known`` has one row per id. The share that is taken shrinks as the ids
    grow in number, so the result stays small without ranking or gathering them.
    """
    counts = known.groupBy(*labels).agg(F.count(F.lit(1)).alias("_ids"))
    chance = F.pmod(F.xxhash64(doc_id), F.lit(1 << 40)) / (1 << 40)
    return known.join(F.broadcast(counts), list(labels)).where(chance * F.col("_ids") < size).drop("_ids")  # a row per combination


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and holds no null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(usable)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in the same run and reads no more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
