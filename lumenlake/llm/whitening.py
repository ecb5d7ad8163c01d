"""Whitening of vectors by shifted Cholesky QR.

The centred rows are factored into orthonormal rows and a triangular factor
without ever being gathered: each pass sums a small Gram matrix over the table,
its Cholesky factor makes the rows more nearly orthonormal, and the factors of
all passes multiply to one. The first passes shift the Gram matrix, so that it
can be factored even if dimensions depend on each other. The factor's singular
value decomposition then gives the principal components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlake.llm.tables import finite_vectors

# An entry c becomes the whole number floor(SCALE * c) + SHIFT; larger ones than LARGEST count as LARGEST in size.
SCALE = 1024
SHIFT = 100_000
LARGEST = 2**27

# Passes over the table at most; two are usual, more are needed if dimensions nearly depend on each other.
PASSES = 6
NEARLY_ORTHONORMAL = 1e-12


def _entries(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled up with entries of zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(vectors), width))
    values[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _summed(rows: DataFrame, part: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a small array over all batches of vectors.

    Each task adds up its own part, and Spark the tasks' parts, entry by entry.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch.column("vector")) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    parts = rows.select("vector").mapInArrow(partial, f"place int, value {kind}")
    return np.array([value for _, value in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])


def orthogonal_factor(gram_with: Callable[[np.ndarray], np.ndarray], rows: int, width: int) -> np.ndarray:
    """A matrix M with the same singular values and right vectors as the rows whose Gram matrices are given.

    ``gram_with(factor)`` is the Gram matrix of the rows after the triangular
    solve with ``factor``. Where they do not become orthonormal, as dimensions
    depend on each other, the last Gram matrix's square root is part of M.
    """
    factor = np.eye(width)
    for turn in range(PASSES):
        gram = gram_with(factor)
        if np.abs(gram - np.eye(width)).max() < NEARLY_ORTHONORMAL or turn == PASSES - 1 or not gram.any():
            break
        shift = 11 * width * (rows + width + 1) * np.finfo(float).eps / 2 * np.trace(gram)
        try:
            step = np.linalg.cholesky(gram + (0 if turn else shift) * np.eye(width))
        except np.linalg.LinAlgError:
            step = np.linalg.cholesky(gram + shift * np.eye(width))
        factor = step.T @ factor
    sizes, directions = np.linalg.eigh(gram)
    return directions * np.sqrt(np.maximum(sizes, 0)) @ directions.T @ factor


def whiten(vectors: DataFrame, components: int, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Each vector's projections on the first principal components, scaled to variance one.

    Entries are first turned into whole numbers (see SCALE). One row per vector
    and component, numbered from 1 by falling variance: the id, component, n
    (vectors), deviation (the squared distance from the mean times n squared,
    exact, null beyond 64 bits), whitened, explained (the component's share of
    all variance) and identity_error (the largest difference of the whitened
    covariance from the identity, one value for all).

    Rows whose vector is null or holds a null or non-finite entry are left out;
    a null id is not, and repeated rows count as often as they occur. Shorter
    vectors count as filled up with zeros. Components without variance are zero,
    and there are no more of them than dimensions.
    """
    rows = finite_vectors(vectors, vector).select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    id_type = rows.schema["id"].dataType.simpleString()
    result = f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", vec_id)

    whole, rest = np.divmod(_summed(rows, lambda v: _entries(v, width).sum(0), "bigint"), n)

    def centred(batch: pa.Array) -> np.ndarray:
        return _entries(batch, width) - whole - rest / n

    def gram_with(factor: np.ndarray) -> np.ndarray:
        def gram(batch: pa.Array) -> np.ndarray:
            solved = np.linalg.solve(factor.T, centred(batch).T)
            return solved @ solved.T

        return _summed(rows, gram, "double").reshape(width, width)

    _, sizes, directions = np.linalg.svd(orthogonal_factor(gram_with, n, width))
    used = min(components, width)
    varied = sizes[:used] > 1e-9 * max(sizes[0], 1e-300)
    scale = np.where(varied, np.sqrt(n) / np.where(varied, sizes[:used], 1), 0)
    projection = directions[:used].T * scale
    explained = sizes[:used] ** 2 / max((sizes**2).sum(), 1e-300)

    def covariance(batch: pa.Array) -> np.ndarray:
        found = centred(batch) @ projection
        return found.T @ found / n

    error = float(np.abs(_summed(rows, covariance, "double").reshape(used, used) - np.diag(varied)).max())

    def deviations(batch: pa.Array) -> list[int | None]:
        """n times the distance from the mean, squared, in Python's unbounded integers."""
        off = _entries(batch, width) - whole
        squares = (off * off).sum(1).tolist()
        exact = int(np.abs(off).max(initial=0)) * int(rest.sum()) < 2**63
        mixed = (off @ rest if exact else off.astype(object) @ rest.astype(object)).tolist()
        fixed = sum(r * r for r in rest.tolist())
        found = [n * n * square - 2 * n * m + fixed for square, m in zip(squares, mixed)]
        return [value if value < 2**63 else None for value in found]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            each = np.repeat(np.arange(size), used)
            columns = [
                batch.column("id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, used + 1), size), pa.int32()),
                pa.array(np.full(size * used, n)),
                pa.array(deviations(batch.column("vector")), pa.int64()).take(pa.array(each)),
                pa.array((centred(batch.column("vector")) @ projection).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * used, error)),
            ]
            yield pa.record_batch(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, result).withColumnRenamed("id", vec_id)
