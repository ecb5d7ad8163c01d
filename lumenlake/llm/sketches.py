"""Document fingerprints that tell how much two versions have in common.

A fingerprint is an invertible Bloom lookup table of a text's passages. The
tables of two versions subtract cell by cell, which removes what they share;
peeling the cells with a single passage left then recovers the digests of all
passages that differ. If a table is too small for the difference, larger ones
are tried.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words per passage. Passages begin anew on every line, so a change in one line
# leaves the others as they are.
PASSAGE_WORDS = 6

# Cells of a fingerprint, and by how much a failed table grows.
CELLS = 24
GROWTH = 6
PLACES = 3

_PASSAGE = re.compile(r"(?:[^\s]+[^\S\n]*){1,%d}" % PASSAGE_WORDS)


def passage_digests(text: str) -> np.ndarray:
    """The distinct 32-bit digests of a text's passages, as 64-bit numbers."""
    digests = {xxhash.xxh32_intdigest(passage.rstrip().encode("utf-8", "surrogatepass")) for passage in _PASSAGE.findall(text)}
    return np.fromiter(digests, np.int64, len(digests))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)


class Tables:
    """One lookup table of ``cells`` cells per owner: counts, digest sums and check sums."""

    def __init__(self, owners: int, cells: int):
        self.cells = cells
        self.sums = np.zeros((3, owners * cells), np.int64)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
        values = (sign, sign * digests, sign * _mixed(digests, 0).astype(np.int64))
        third = self.cells // PLACES
        for place in range(PLACES):
            cell = owner * self.cells + place * third + (_mixed(digests, place + 1) % np.uint64(third)).astype(np.int64)
            for sums, value in zip(self.sums, values):
                np.add.at(sums, cell, value)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests came out per owner, and whether nothing was left."""
        owners = self.sums.shape[1] // self.cells
        found = np.zeros(owners, np.int64)
        look = np.arange(self.sums.shape[1])
        while len(look):
            count, total, check = self.sums[:, look]
            single = np.abs(count) == 1
            digests = total * count
            single &= (digests >= 0) & (_mixed(digests, 0).astype(np.int64) == check * count)
            owner, digests, sign = look[single] // self.cells, digests[single], count[single]
            if not len(owner):
                break
            _, first = np.unique(np.stack([owner, digests]), axis=1, return_index=True)
            owner, digests, sign = owner[first], digests[first], sign[first]
            found += np.bincount(owner, minlength=owners)
            self.add(owner, digests, -sign)
            look = np.flatnonzero(self.sums[0] != 0)
        return found, ~self.sums.reshape(3, owners, self.cells).any((0, 2))


def fingerprint(digests: np.ndarray) -> str:
    """The table of CELLS cells as text: equal sets of passages give equal fingerprints."""
    table = Tables(1, CELLS)
    table.add(np.zeros(len(digests), np.int64), digests, np.ones(len(digests), np.int64))
    count, total, check = table.sums
    packed = np.rec.fromarrays([count.astype("<u4"), total.astype("<u4"), check.astype("<u2")])
    return base64.b64encode(packed.tobytes()).decode()


def likeness(pairs: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each pair of digest sets, the share of all their passages that both have; 1 if neither has any."""
    sizes = np.array([len(a) + len(b) for a, b in pairs], np.int64)
    different = np.zeros(len(pairs), np.int64)
    left, cells = np.arange(len(pairs)), CELLS
    while len(left):
        table = Tables(len(left), cells)
        for side, sign in ((0, 1), (1, -1)):
            digests = [pairs[i][side] for i in left.tolist()]
            owner = np.repeat(np.arange(len(left)), [len(d) for d in digests])
            table.add(owner, np.concatenate(digests), np.full(len(owner), sign))
        found, whole = table.peel()
        different[left[whole]] = found[whole]
        left, cells = left[~whole], cells * GROWTH
    return np.where(sizes > 0, (sizes - different) / np.maximum(sizes + different, 1), 1.0)


def edited_text(text: str, following: str) -> str:
    """``text`` whose last quarter gives way to as much of the start of ``following``."""
    changed = len(text) // 4
    return text[: len(text) - changed] + following[:changed]


COMPARED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)

# Documents that are compared at once; it bounds the memory of the larger tables.
TOGETHER = 200


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compared(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        digests = [passage_digests(text) for _, text in rows]
        edited = [edited_text(text, following) for (_, text), (_, following) in zip(rows, rows[1:])]
        edited_digests = [passage_digests(text) for text in edited]
        near = likeness([*zip(digests, edited_digests), *zip(digests, digests[1:])]).reshape(2, -1)
        columns = [
            pa.array([doc_id for doc_id, _ in rows[:-1]], pa.int64()),
            pa.array([len(text) for _, text in rows[:-1]], pa.int64()),
            pa.array(edited, pa.string()),
            pa.array([fingerprint(d) for d in digests[:-1]], pa.string()),
            pa.array([fingerprint(d) for d in edited_digests], pa.string()),
            *map(pa.array, near),
        ]
        return pa.RecordBatch.from_arrays(columns, names=COMPARED.fieldNames())

    rows: list[tuple[int, str]] = []
    stretch = None
    for batch in batches:
        for number, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("_stretch", "doc_id", "text"))):
            if number != stretch or len(rows) > TOGETHER:
                if len(rows) > 1:
                    yield compared(rows)
                rows = rows[-1:] if number == stretch else []
            stretch = number
            rows.append((doc_id, text or ""))
    if len(rows) > 1:
        yield compared(rows)


def compare_versions(docs: DataFrame, documents_per_stretch: int = 4_000, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and its edited version, and their likeness; rows are those of COMPARED.

    The edit takes the start of the next document in order of id; the last
    document is followed by the first. Repeated ids follow each other in order
    of text, and rows without an id come after all others, in order of a hash
    of their text. Both parts are cut into stretches at their quantiles, and
    the first document of a stretch also goes to the end of the one before, so
    each task finds every text it needs next to it. A null text is empty.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumns({"_no_id": F.isnull("doc_id"), "_key": F.coalesce("doc_id", F.xxhash64("text"))})
    sizes = dict(rows.groupBy("_no_id").count().collect())

    def bounds_of(no_id: bool, key: str) -> list[float]:
        stretches = -(-sizes.get(no_id, 0) // documents_per_stretch)
        shares = [i / stretches for i in range(1, stretches)]
        part = rows.where(F.col("_no_id") == no_id)
        return sorted(set(part.approxQuantile(key, shares, 0.1 / stretches))) if shares else []

    with_id, without_id = bounds_of(False, "doc_id"), bounds_of(True, "_key")

    @F.arrow_udf(returnType=T.IntegerType())
    def stretch_of(no_id: pa.Array, keys: pa.Array) -> pa.Array:
        values = keys.to_numpy()
        after = len(with_id) + 1 + np.searchsorted(without_id, values, side="right")
        found = np.where(no_id.to_numpy(zero_copy_only=False), after, np.searchsorted(with_id, values, side="right"))
        return pa.array(found.astype(np.int32))

    placed = rows.withColumn("_stretch", stretch_of("_no_id", "_key"))
    # One row per stretch: each is the document that follows the stretch before it.
    firsts = sorted(placed.groupBy("_stretch").agg(F.first("_no_id"), F.min("_key")).collect())
    follows = [(no_id, key, firsts[i - 1][0]) for i, (_, no_id, key) in enumerate(firsts)]
    before = docs.sparkSession.createDataFrame(follows, "_no_id boolean, _key long, _before int")
    followers = (
        rows.join(F.broadcast(before), ["_no_id", "_key"])
        .groupBy("doc_id", "_key", "_before")
        .agg(F.min("text").alias("text"))
        .select(F.col("_before").alias("_stretch"), F.lit(True).alias("_last"), "_key", "doc_id", "text")
    )
    together = placed.select("_stretch", F.lit(False).alias("_last"), "_key", "doc_id", "text").union(followers)
    stretches = len(with_id) + len(without_id) + 1 + (True in sizes)
    ordered = together.repartitionById(stretches, "_stretch").sortWithinPartitions("_stretch", "_last", "_key", "text")
    return ordered.select("_stretch", "doc_id", "text").mapInArrow(_compare, COMPARED)
