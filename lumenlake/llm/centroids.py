"""Centroid clustering with heap-ordered bounds.

A vector can only change its cluster once the centroids have moved further than
the gap between its nearest and its second nearest one. Each cluster keeps a
heap of these gaps. How far the centroids have moved so far is added up in one
offset per cluster, so that a round compares only the tops of the heaps: it pops
the vectors whose gap has run out and measures their distances anew.

The table is cut into blocks where it is read. A block holds its vectors and
their heaps, and every round writes the blocks to the shared work folder, so a
lost executor costs one round's tasks. Only sums per cluster reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lumenlake.llm.tables import finite_vectors, remove_folder
from lumenlake.session import new_work_dir

# Components are multiplied by this and rounded down, so that distances are exact integers.
SCALE = 256

MOVES = "moves array<struct<cluster: int, members: bigint, sums: array<bigint>>>"


@dataclass
class Block:
    """Some vectors with a heap per cluster of (offset at which the gap runs out, row).

    The last heap holds the rows that have no cluster yet.
    """

    ids: pa.Array
    vectors: np.ndarray
    heaps: list[list[tuple[float, int]]]

    def clusters(self) -> np.ndarray:
        found = np.empty(len(self.vectors), np.int64)
        for cluster, heap in enumerate(self.heaps):
            found[[row for _, row in heap]] = cluster
        return found

    def stored(self, schema: pa.Schema, moves: list[dict]) -> pa.RecordBatch:
        """One row; the vectors take as few bytes per component as they need."""
        kind = next(k for k in (np.int16, np.int32) if np.abs(self.vectors).max(initial=0) <= np.iinfo(k).max)
        entries = [entry for heap in self.heaps for entry in heap]
        columns = [
            pa.ListArray.from_arrays(pa.array([0, len(self.ids)], pa.int32()), self.ids),
            [self.vectors.astype(kind).tobytes()],
            [np.array([key for key, _ in entries], np.float64).tobytes()],
            [np.array([row for _, row in entries], np.int32).tobytes()],
            [[len(heap) for heap in self.heaps]],
            [moves],
        ]
        arrays = [c if isinstance(c, pa.Array) else pa.array(c, field.type) for c, field in zip(columns, schema)]
        return pa.record_batch(arrays, schema=schema)

    @classmethod
    def read(cls, row: pa.RecordBatch, dimensions: int) -> Block:
        ids = row.column("ids").flatten()
        data = row.column("vectors")[0].as_buffer()
        kind = f"i{data.size // (len(ids) * dimensions)}"
        vectors = np.frombuffer(data, kind).reshape(-1, dimensions).astype(np.int64)
        keys = np.frombuffer(row.column("keys")[0].as_buffer(), np.float64).tolist()
        rows = np.frombuffer(row.column("rows")[0].as_buffer(), np.int32).tolist()
        entries = iter(zip(keys, rows))
        heaps = [[next(entries) for _ in range(size)] for size in row.column("sizes")[0].as_py()]
        return cls(ids, vectors, heaps)


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distances; doubles are faster and used as long as they hold every integer."""
    largest = int(max(np.abs(vectors).max(initial=0), np.abs(centers).max(initial=0)))
    kind = np.float64 if 4 * centers.shape[1] * largest**2 < 2**53 else np.int64
    a, b = vectors.astype(kind), centers.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def reassign(block: Block, centers: np.ndarray, offsets: np.ndarray) -> list[dict]:
    """Pop the vectors whose gap has run out and give them to their nearest centroid, ties to the first.

    Returns what each cluster gained and lost: members and sums of components.
    """
    rows, before = [], []
    for cluster, heap in enumerate(block.heaps):
        while heap and heap[0][0] <= offsets[cluster]:
            rows.append(heappop(heap)[1])
            before.append(cluster)
    if not rows:
        return []
    vectors = block.vectors[rows]
    distances = squared_distances(vectors, centers)
    nearest = distances.argmin(1)
    lasting = np.full(len(rows), np.inf)
    if len(centers) > 1:
        own, second = np.sqrt(np.partition(distances, 1, 1)[:, :2].T)
        # The last term outweighs all rounding, so a vector may be measured once too often but never too seldom.
        lasting = offsets[nearest] + second - own - 1e-12 * (offsets[nearest] + second)
    for key, row, cluster in zip(lasting.tolist(), rows, nearest.tolist()):
        heappush(block.heaps[cluster], (key, row))

    moved = np.flatnonzero(nearest != before)
    members = np.zeros(len(centers) + 1, np.int64)
    sums = np.zeros((len(centers) + 1, centers.shape[1]), np.int64)
    for clusters, sign in ((nearest[moved], 1), (np.array(before)[moved], -1)):
        np.add.at(members, clusters, sign)
        np.add.at(sums, clusters, sign * vectors[moved])
    changed = np.flatnonzero(np.append((members[:-1] != 0) | sums[:-1].any(1), False))
    return [{"cluster": c, "members": members[c], "sums": sums[c]} for c in changed.tolist()]


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dimensions: int,
    seed: int = 0,
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of moving the centroids to their vectors' means.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. A round gives every vector to its nearest centroid, ties to
    the smaller number, and then replaces each centroid by the mean of its
    vectors, rounded down; one without vectors stays. At last all vectors are
    given to their nearest centroid again.

    Columns are the id, cluster, distance (squared), cluster_inertia and inertia
    (its sums) and centroid. Rows whose vector is null, has another length or a
    null or non-finite component are left out; a null id is not. Repeated rows
    count as often as they occur. With fewer vectors than clusters each one
    starts a cluster. Components count as at most 2**19 (for 64 dimensions) in
    size, so that distances fit into 64 bits.
    """
    spark = vectors.sparkSession
    bound = math.isqrt(2**60 // dimensions)
    kept = finite_vectors(vectors, vector).where(F.size(vector) == dimensions)
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(bound)), F.lit(-bound))))
    rows = kept.select(F.col(vec_id).alias("id"), whole.alias("vector"))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = rows.orderBy(by_hash, "vector").limit(clusters).collect()
    centers = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)

    id_type = rows.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance bigint"
    if not first:
        nothing = f"{result}, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return spark.createDataFrame([], nothing).withColumnRenamed("id", vec_id)
    stored = f"ids array<{id_type}>, vectors binary, keys binary, rows binary, sizes array<int>, {MOVES}"
    schema = to_arrow_schema(T.StructType.fromDDL(stored))

    def new_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
                waiting = [(-math.inf, row) for row in range(len(matrix))]
                yield Block(batch.column("id"), matrix, [*([] for _ in centers), waiting])

    def known_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield Block.read(batch.slice(i, 1), dimensions)

    folder = new_work_dir(spark, "clusters")
    members, sums = np.zeros(len(centers), np.int64), np.zeros(centers.shape, np.int64)
    offsets = np.zeros(len(centers) + 1)
    source, read = rows, new_blocks
    for turn in range(rounds + 1):

        def settle(batches, read=read, centers=centers, offsets=offsets.copy()):
            for block in read(batches):
                moves = reassign(block, centers, offsets)
                yield block.stored(schema, moves)

        source.mapInArrow(settle, stored).write.parquet(f"{folder}/{turn}")
        if turn:
            remove_folder(spark, f"{folder}/{turn - 1}")
        source, read = spark.read.parquet(f"{folder}/{turn}"), known_blocks
        totals = [F.sum(F.col("move.sums")[i]) for i in range(dimensions)]
        by_cluster = source.select(F.explode("moves").alias("move")).groupBy("move.cluster")
        moves = by_cluster.agg(F.sum("move.members"), *totals).collect()
        if turn == rounds or not moves:  # without moves no later round changes anything
            break
        for cluster, gained, *total in moves:
            members[cluster] += gained
            sums[cluster] += total
        means = np.where(members[:, None] > 0, sums // np.maximum(members, 1)[:, None], centers)
        drift = np.sqrt(((means - centers) ** 2).sum(1).astype(np.float64))
        others = np.array([np.delete(drift, c).max(initial=0) for c in range(len(drift))])
        offsets[:-1] += (drift + others) * (1 + 1e-12)
        centers = means

    def measured(batches, centers=centers):
        for block in known_blocks(batches):
            own = block.clusters()
            distance = ((block.vectors - centers[own]) ** 2).sum(1)
            yield pa.record_batch([block.ids, pa.array(own, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    found = source.select("ids", "vectors", "keys", "rows", "sizes").mapInArrow(measured, result)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(c, total, sum(inertia.values()), centers[c].tolist()) for c, total in inertia.items()]
    per_cluster = spark.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    joined = found.join(F.broadcast(per_cluster), "cluster")
    return joined.select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

