"""Byte-level BPE encoding and decoding of whole texts.

A word starts as its single bytes, and the adjacent pair of lowest rank is
merged again and again until no pair is in the vocabulary. Texts are put
together from their encoded words, and decoding joins the byte pieces of the
ids.

Every text is encoded where it lies, in one step without a shuffle. A worker
remembers a bounded number of words, so it merges a common word only once.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts that are encoded before their ids are passed on.
TEXTS_TOGETHER = 1_000

# A worker forgets its encoded words when it holds this many, and never keeps
# longer ones than this many characters, so its memory stays bounded.
WORDS_HELD = 200_000
LONGEST_HELD = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a ``.tiktoken`` file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word: its leftmost pair of lowest rank is merged until none is left.

    Pairs wait in a heap, so the time grows little faster than the length of the word.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = [*range(1, size + 1), 0]  # where the part that starts at a place ends; 0 once it is merged into another
    before = [*range(-1, size)]  # where the part before it starts
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle], before[end] = end, 0, start
        for left, right in ((before[start], end), (start, ends[end])):
            if left >= 0 and right and (rank := ranks.get(word[left:right])) is not None:
                heappush(pairs, (rank, left, right))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


# A space that is not the start of a word: two in a row, before a line break, or at the end.
LOOSE_SPACE = regex.compile(r" (?:\s|$)")
_SPLIT = regex.compile(SPLIT_PATTERN)


class _Memory(dict):
    """Token ids of strings, as little-endian bytes; ``encode`` makes those that it does not hold."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        ids = self.encode(key)
        if len(key) <= LONGEST_HELD:
            if len(self) >= WORDS_HELD:
                self.clear()
            self[key] = ids
        return ids


class _Encoder:
    """Encodes texts, and remembers their words and the stretches that follow one space each.

    A word never reaches over the start of such a stretch, so each distinct
    stretch needs splitting only once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = _Memory(self._word)
        self.stretches = _Memory(self._stretch)

    def _word(self, word: str) -> bytes:
        return np.array(merged_ids(word.encode(), self.ranks), "<u4").tobytes()

    def _stretch(self, stretch: str) -> bytes:
        return self._whole(" " + stretch)

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _SPLIT.findall(text)))

    def ids(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self._whole(text)
        first, *stretches = text.split(" ")
        return b"".join([self._whole(first), *map(self.stretches.__getitem__, stretches)])


def _encoded(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[_Encoder], text: str, keep: list[str], decoded: str | None
) -> Iterator[pa.RecordBatch]:
    pieces = {rank: token for token, rank in encoder.value.ranks.items()} if decoded else {}
    for batch in (b.slice(i, TEXTS_TOGETHER) for b in batches for i in range(0, b.num_rows, TEXTS_TOGETHER)):
        ids = [encoder.value.ids(value.as_py() or "") for value in batch.column(text)]
        columns = {"ids": pa.array(ids, pa.binary())}
        if decoded:
            columns[decoded] = pa.array((_decoded(one, pieces) for one in ids), pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, *columns.values()], names=[*keep, *columns])


def encode(
    docs: DataFrame, ranks_path: str, text: str = "text", keep: Sequence[str] = ("doc_id",), decoded: str | None = None
) -> DataFrame:
    """The ``keep`` columns and ``ids``: the token ids of each whole text.

    ``decoded`` names a further column for the bytes that the ids stand for, as
    ``decoder`` gives them, so that a round trip needs no step of its own.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text
    has none. Every row is encoded by itself, so repeated rows repeat.
    """
    keep = [column for column in keep if column.lower() != "ids"]
    source = docs.select(*dict.fromkeys([*keep, text]))
    fields = [T.StructField(f.name, f.dataType) for f in source.schema if f.name in keep]
    # A worker keeps a broadcast value, and with it the words it has met, from task to task.
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(read_ranks(ranks_path)))
    return source.mapInArrow(
        lambda batches: _encoded(batches, encoder, text, [f.name for f in fields], decoded),
        T.StructType([*fields, *(T.StructField(name, T.BinaryType()) for name in ["ids", decoded] if name)]),
    )


def _decoded(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decoder(ranks_path: str) -> Callable[[Column], Column]:
    """A column function from ``ids`` as ``encode`` gives them to the bytes that they stand for."""
    pieces = {rank: token for token, rank in read_ranks(ranks_path).items()}

    @F.arrow_udf(returnType=T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array((None if one is None else _decoded(one, pieces) for one in ids.to_pylist()), pa.binary())

    return decode
