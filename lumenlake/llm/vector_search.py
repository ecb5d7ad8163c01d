"""Exact top-k search over vectors by the MaxScore method.

A query's dimensions are its terms. Each shard knows how much a dimension can
add to a score at most. The dimensions that together cannot lift a vector over
the k-th best score are non-essential: the essential ones are read for all
vectors, the others only for those that can still compete. The shards' best
results are merged in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import finite_vectors

# Vectors per shard and queries per block; each task compares one block with one shard.
SHARD_VECTORS = 4_096
BLOCK_QUERIES = 2_048

# Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256

# Non-essential dimensions are read in groups of this many between two checks.
PROBED_TOGETHER = 8

FOUND = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query_hash", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("score", T.LongType()),
    ]
)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.array(row, np.int64) for row in vectors.to_pylist()]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    return matrix


class Shard:
    """Some of the vectors, with the smallest and largest value of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lows, self.highs = vectors.min(0, initial=0), vectors.max(0, initial=0)

    def without(self, query_id: int, query: np.ndarray) -> np.ndarray:
        """The places of all vectors but one that has the query's id and components."""
        width = min(len(query), self.vectors.shape[1])
        same = np.flatnonzero(self.ids == query_id)
        own = self.vectors[same]
        equal = (own[:, :width] == query[:width]).all(1) & ~own[:, width:].any(1) & ~query[width:].any()
        return np.delete(np.arange(len(self.ids)), same[equal][:1])

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Ids and scores of the ``k`` best vectors besides the query's own, ties to smaller ids."""
        others = self.without(query_id, query)
        width = min(len(query), self.vectors.shape[1])
        query, vectors = query[:width], self.vectors[:, :width]
        ends = np.stack([query * self.lows[:width], query * self.highs[:width]])
        order = np.argsort(-ends.max(0), kind="stable")
        # What the dimensions from each place in the order on can still add at most and at least.
        most, least = (np.append(np.cumsum(end[order][::-1])[::-1], 0) for end in (ends.max(0), ends.min(0)))
        first = vectors[others[: 16 * k]] @ query
        threshold = np.partition(first, -k)[-k] if len(first) >= k else np.iinfo(np.int64).min

        essential = int(np.argmax(most < threshold)) if (most < threshold).any() else width
        scores = vectors[np.ix_(others, order[:essential])] @ query[order[:essential]]
        done = essential
        while done < width:
            compete = scores + most[done] >= threshold
            others, scores = others[compete], scores[compete]
            dims = order[done : done + PROBED_TOGETHER]
            scores = scores + vectors[np.ix_(others, dims)] @ query[dims]
            done += len(dims)
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k] + least[done])
        best = np.lexsort((self.ids[others], -scores))[:k]
        return list(zip(self.ids[others[best]].tolist(), scores[best].tolist()))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    Columns are query_id, rank (from 1), vec_id and score; ties go to the
    smaller id. Rows with a null id or vector, or with a null or non-finite
    component, take no part. Ids may repeat: every row of ``queries`` gets its
    own ranking, and only one row with its id and vector is left out of it.
    Scores have 64 bits, which is enough for components below 2**20 in up to
    128 dimensions.
    """

    def whole_numbers(rows: DataFrame) -> DataFrame:
        numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
        usable = finite_vectors(rows, vector).where(F.col(vec_id).isNotNull())
        return usable.select(F.col(vec_id).cast("long").alias("id"), numbers.alias("vector"))

    def parts(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    asked, known = whole_numbers(queries), whole_numbers(vectors)
    shards, blocks = parts(known, SHARD_VECTORS), parts(asked, BLOCK_QUERIES)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Every distinct row in one part of its own side and beside each part of the other side."""
        distinct = rows.groupBy("id", "vector").agg(F.count(F.lit(1)).alias("copies"))
        hashed = distinct.withColumn("hash", F.xxhash64("vector"))
        return hashed.withColumn(own, F.pmod(F.xxhash64("id", "hash"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))
        )

    def compare(block: pa.Table, part: pa.Table) -> pa.Table:
        # No ranking can hold more than k copies of a row, besides the query's own.
        times = np.minimum(part.column("copies").to_numpy(), k + 1)
        shard = Shard(np.repeat(part.column("id").to_numpy(), times), np.repeat(_matrix(part.column("vector")), times, axis=0))
        found = []
        asked = zip(*(block.column(name).to_pylist() for name in ("id", "hash", "copies")))
        for query, numbers in zip(asked, _matrix(block.column("vector"))):
            found += [(*query, *match) for match in shard.best(query[0], numbers, k)]
        columns = zip(*found) if found else [()] * len(FOUND)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=FOUND.fieldNames())

    per_shard = (
        dealt(asked, "block", blocks, "shard", shards)
        .groupBy("block", "shard")
        .cogroup(dealt(known, "shard", shards, "block", blocks).groupBy("block", "shard"))
        .applyInArrow(compare, FOUND)
    )
    place = F.row_number().over(Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id"))
    ranked = per_shard.withColumn("rank", place).where(F.col("rank") <= k)
    each = ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("query_id", "rank", "vec_id", "score")
