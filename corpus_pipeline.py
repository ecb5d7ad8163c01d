"""The corpus pipeline: from raw documents to packed training sequences.

Every stage reads what its predecessor has written, so a lost executor costs
no more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenlake.llm import queries
from lumenlake.session import new_work_dir

STAGES = [
    ("language", queries.clear_language),
    ("toxicity", queries.without_toxic),
    ("near_duplicates", queries.one_of_each_group),
    ("personal_data", queries.without_personal_data),
    ("packing", queries.training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
