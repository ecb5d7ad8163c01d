"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint is cut into segments. Two fingerprints within the bit distance
must nearly agree in one of them, so each looks up all values within a small
Hamming ball of its segments in a table of the others' segments, and the whole
distance decides about every match.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import stored
from lumenlake.operators.groups import linked_groups

BITS = 64
SEGMENTS = 3
SEED = 42


def fingerprint_text(text: str | None, words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; a bit is set if most shingles set it."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: only A-Z and ASCII space
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of its word shingles; a text without words has zero."""

    @F.arrow_udf(returnType=T.LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(value.as_py(), words) for value in texts], pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint"))


def _segments(distance: int) -> list[tuple[int, int, int]]:
    """Shift, width and ball radius of each segment.

    If each segment differed in more bits than its radius, the whole would
    differ in more than ``distance``, so no pair is missed.
    """
    widths = [len(part) for part in np.array_split(np.arange(BITS), SEGMENTS)]
    radii = [(distance + 1 + i) // SEGMENTS - 1 for i in reversed(range(SEGMENTS))]
    shifts = [sum(widths[:i]) for i in range(SEGMENTS)]
    return [part for part in zip(shifts, widths, radii) if part[2] >= 0]


def _segment_keys(number: int, shift: int, width: int, radius: int) -> tuple[Column, Column]:
    """A segment's value, and the greater values within ``radius`` bits of it.

    Of two segments that differ, the lesser looks up the greater. The number
    keeps the values of different segments apart.
    """
    value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1)
    flips = [sum(1 << bit for bit in bits) for n in range(1, radius + 1) for bits in combinations(range(width), n)]
    masks = F.array(*map(F.lit, flips)).cast("array<bigint>")
    near = F.filter(F.transform(masks, lambda mask: value.bitwiseXOR(mask)), lambda other: other > value)
    return value + F.lit(number << 32), F.transform(near, lambda other: other + F.lit(number << 32))


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values in ``fingerprint`` at most ``distance`` bits apart."""
    table, probes = [], []
    for number, segment in enumerate(_segments(distance)):
        own, near = _segment_keys(number, *segment)
        table.append(own)
        probes += [F.array(own), near]
    known = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*table)).alias("key"))
    asked = prints.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*probes)).alias("key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = asked.join(known, (asked["key"] == known["key"]) & close & (F.col("a") != F.col("b")))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, words: int, distance: int, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to. Null and
    empty texts have fingerprint zero and are linked like any other. A null id
    never stands for its component unless no other id is there.
    """
    prints = stored(fingerprints(docs, words, text, doc_id))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = linked_groups(linked_fingerprints(distinct, distance))
    labelled = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    labelled = stored(labelled)
    components = stored(labelled.groupBy("label").agg(F.min("first").alias("component_id")))
    by_print = stored(labelled.join(components, "label").select("fingerprint", "component_id"))
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
