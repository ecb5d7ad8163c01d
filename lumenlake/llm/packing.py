"""Packs tokenized documents into as few fixed-length sequences as possible.

The packer is the minimum-bin-slack heuristic: each sequence gets the fullest
combination of the lengths still available, found by subset-sum dynamic
programming over bitsets. Only the number of pieces of each length matters for
that, so the plan is made from one small histogram and repeats a combination
as often as the counts allow; Spark then gives every piece its place.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.byte_pairs import LOOSE_SPACE, SPLIT_PATTERN, read_ranks
from lumenlake.llm.tables import stored

# Encoded words that a worker keeps. Common words come up first, so it keeps the
# first ones and encodes later ones each time.
STRETCHES_HELD = 200_000

# Pieces of one length are numbered in at least this many groups, so that a very
# common length is spread over tasks.
RANK_GROUPS = 64


class Place(NamedTuple):
    """Where the pieces of one length go that have ranks from ``first`` to before ``end``.

    ``per_sequence`` of them lie side by side from ``offset`` on in each
    sequence, beginning with sequence ``sequence``.
    """

    length: int
    first: int
    end: int
    per_sequence: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each available length fill ``room`` best."""
    reached, stages = 1, []
    fits = (1 << (room + 1)) - 1
    for length in sorted((n for n, count in counts.items() if count and n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            stages.append((length, reached))
            grown = (reached | reached << length) & fits
            if grown == reached:
                stages.pop()
                break
            reached = grown
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {}
    for length, before in reversed(stages):
        if not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Place]:
    """Places for all pieces of a length histogram, longest pieces first."""
    left = {length: count for length, count in counts.items() if count}
    done = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        used = fullest(rest, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // number for length, number in used.items())
        offset = 0
        for length, number in sorted(used.items(), reverse=True):
            taken = number * times
            places.append(Place(length, done[length], done[length] + taken, number, sequence, offset))
            done[length] += taken
            left[length] -= taken
            offset += number * length
            if not left[length]:
                del left[length]
        sequence += times
    return places


class _Encoder(dict):
    """Token ids of texts, as bytes; what follows each single space is encoded once and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        ids = self.whole(" " + stretch)
        if len(self) < STRETCHES_HELD:
            self[stretch] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return b"".join([self.whole(first), *map(self.__getitem__, rest)])


def _pieces(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[_Encoder], end_id: int, capacity: int, keep: list[str], text: str
) -> Iterator[pa.RecordBatch]:
    end = array("I", [end_id]).tobytes()
    for batch in batches:
        rows, numbers, starts, lengths, ids = [], [], [], [], []
        for row, value in enumerate(batch.column(text)):
            whole = encoder.value.ids(value.as_py() or "") + end
            total = len(whole) // 4
            start, stop = 0, (total - 1) % capacity + 1
            number = 0
            while start < total:
                rows.append(row)
                numbers.append(number)
                starts.append(start)
                lengths.append(stop - start)
                ids.append(whole[4 * start : 4 * stop])
                start, stop, number = stop, stop + capacity, number + 1
        kept = batch.select(keep).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                *kept.columns,
                pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            names=[*keep, "piece", "start", "length", "ids"],
        )


def cut_documents(
    docs: DataFrame,
    ranks_path: str,
    end_id: int,
    capacity: int,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenized documents with an end token, in pieces of at most ``capacity`` tokens.

    Only the first piece of a longer document may be shorter than that. Each
    row has the ``keep`` columns, ``piece``, ``start`` (the document's tokens
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    A null or empty text is a piece with just the end token. ``ranks_path`` is
    a byte-level vocabulary in the ``.tiktoken`` format.
    """
    made = ["piece", "start", "length", "ids"]
    keep = [column for column in keep if column.lower() not in made]
    source = docs.select(*dict.fromkeys([*keep, text]))
    # A worker keeps a broadcast value, and with it the words it has met, from task to task.
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(read_ranks(ranks_path)))
    kinds = [T.IntegerType(), T.LongType(), T.LongType(), T.BinaryType()]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in source.schema if f.name in keep]
        + [T.StructField(name, kind) for name, kind in zip(made, kinds)]
    )
    return source.mapInArrow(
        lambda batches: _pieces(batches, encoder, end_id, capacity, keep, text), schema
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in the packed sequences.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are
    carried along. Every row gets a place, repeated rows included. The numbers
    of sequences have gaps, as pieces that fill one alone are numbered where
    they lie.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    rows = pieces.select("length", F.struct("*").alias("piece"))
    full = F.col("length") == capacity
    # More groups for larger inputs, so that each stays small.
    groups = max(RANK_GROUPS, pieces.rdd.getNumPartitions())
    grouped = rows.where(~full).withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    sizes = stored(grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("size")))
    # At most one row per length.
    counts = dict(sizes.groupBy("length").agg(F.sum("size")).collect())
    plan = plan_sequences(counts, capacity)
    planned = max((p.sequence + (p.end - p.first) // p.per_sequence for p in plan), default=0)
    places = pieces.sparkSession.createDataFrame(
        plan, "length long, first long, end long, per_sequence long, sequence long, first_offset long"
    )

    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("piece")
    ranked = (
        grouped.withColumn("place", F.row_number().over(within) - 1)
        .join(before, ["length", "group"])
        .select("length", "piece", (F.col("place") + F.col("before")).alias("rank"))
    )
    in_place = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    steps = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(places.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & in_place)
    return placed.select(
        "piece.*",
        (F.col("sequence") + F.floor(steps / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + steps % F.col("per_sequence") * F.col("length")).alias("offset"),
    ).union(
        rows.where(full).select("piece.*", F.lit(planned) + F.monotonically_increasing_id(), F.lit(0).cast("long"))
    )
