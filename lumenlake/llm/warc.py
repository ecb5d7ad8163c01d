"""Web archives: writing WARC files, and reading them into one ordered capture history.

Each archive yields an index of its records sorted by URL key and time. These
runs are merged with a loser tree, so that captures of a page follow each other
in order across all archives.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import stored

# A payload shorter than this is written again rather than referred to.
LEAST_REVISIT_BYTES = 1_000

# Records per archive file for payloads below so many bytes, so that one file fits
# in a task's memory. Larger payloads have a file each.
ARCHIVE_RECORDS = {1 << 16: 2_000, 1 << 22: 32}

# Captures that one task merges, about: it holds its share of every archive's run.
MERGED_TOGETHER = 100_000

# What the standard calls a record that refers to an earlier one with the same payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records end with two line breaks; the text writer puts them between its rows.
RECORD_END = "\r\n\r\n"

CAPTURE = T.StructType(
    [
        T.StructField("url_key", T.StringType()),
        T.StructField("captured_at", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("archive", T.StringType()),
        T.StructField("position", T.LongType()),
    ]
)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record per row of ``pages`` into gzip-compressed archives in ``folder``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``captured_at`` (a
    timestamp). Of the records with equal payloads of at least
    LEAST_REVISIT_BYTES, the one with the largest page id holds the payload and
    the others refer to it. A null payload is empty and a null URL is written
    as an empty one. Small and large pages go to separate archives, which hold
    the fewer records the larger their pages are.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "").alias("url"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        body.alias("body"),
        F.octet_length(body).cast("long").alias("size"),
        F.sha1(body.cast("binary")).alias("digest"),
    )
    large = rows.where(F.col("size") >= LEAST_REVISIT_BYTES)
    holders = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
    # Stored, so that Spark can split the join below at a payload with very many copies.
    holders = stored(holders.where("copies > 1").select("digest", "holder"))
    judged = rows.join(holders, "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.when(F.col("page_id").isNull(), "").otherwise(header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "holder", F.lit(">"))),
                header("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ),
        ).otherwise(""),
        header("WARC-Payload-Length", F.col("size").cast("string")),
        header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("body")),
    )
    per_file = F.lit(1)
    for limit, records in sorted(ARCHIVE_RECORDS.items(), reverse=True):
        per_file = F.when(F.col("size") < limit, records).otherwise(per_file)
    # As many rows as there are kinds of archives; an empty table still makes the folder.
    kinds = [row[0] for row in rows.select(per_file).distinct().collect()] or [1]
    for records in kinds:
        writer = judged.where(per_file == records).select(record.alias("value")).write.mode("append")
        writer.options(lineSep=RECORD_END, maxRecordsPerFile=records, compression="gzip").text(folder)


def url_key(url: str) -> str:
    """Host parts from the top domain down, then the path: pages of a site sort together."""
    host, _, rest = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + rest


def read_records(data: BinaryIO, archive: str) -> Iterator[tuple]:
    """The captures of one archive, as rows of CAPTURE, in file order.

    A response's length and digest are taken from its payload. One record at a
    time is held in memory.
    """
    at = 0
    while version := data.readline():
        lines = []
        while (line := data.readline()) != b"\r\n":
            if not line:
                raise EOFError(f"{archive} ends within the record at {at}")
            lines.append(line)
        headers = dict(line.decode("utf-8", "replace").removesuffix("\r\n").split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        payload = data.read(length)
        data.read(len(RECORD_END))
        ids = [headers.get(name, "").removeprefix("<urn:page:").rstrip(">") for name in ("WARC-Record-ID", "WARC-Refers-To")]
        page_id, refers_to = (int(value) if value else None for value in ids)
        if headers["WARC-Type"] == "revisit":
            size, digest = int(headers["WARC-Payload-Length"]), headers["WARC-Payload-Digest"].partition(":")[2]
        else:
            size, digest = length, hashlib.sha1(payload).hexdigest()
        url, date = headers.get("WARC-Target-URI", ""), headers["WARC-Date"]
        yield url_key(url), date, page_id, headers["WARC-Type"], refers_to, size, digest, archive, at
        at += len(version) + sum(map(len, lines)) + 2 + length + len(RECORD_END)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (key, value) with a loser tree.

    Every inner node keeps the run that lost there, so that after each output
    only the games on the winner's way up are played again.
    """
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads]

    def beats(a: int, b: int) -> bool:
        if current[a] is None or current[b] is None:
            return current[b] is None and current[a] is not None
        return (current[a][0], a) < (current[b][0], b)

    size = len(runs)
    losers = [-1] * size
    winner = -1
    for run in range(size):  # a run waits at the first free node for its opponent
        node, player = (run + size) // 2, run
        while node and losers[node] >= 0:
            if beats(losers[node], player):
                losers[node], player = player, losers[node]
            node //= 2
        if node:
            losers[node] = player
        else:
            winner = player
    while size and current[winner] is not None:
        yield current[winner][1]
        current[winner] = next(heads[winner], None)
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] if row[2] is not None else -1, row[7], row[8]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {T.StringType(): pa.string(), T.LongType(): pa.int64()}
    columns = zip(*rows) if rows else [()] * len(CAPTURE)
    arrays = [pa.array(column, kinds[field.dataType]) for column, field in zip(columns, CAPTURE)]
    return pa.RecordBatch.from_arrays(arrays, names=CAPTURE.fieldNames())


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            name = os.path.basename(path.as_py())
            with gzip.open(pa.BufferReader(content.as_buffer())) as records:
                yield _batch(sorted(read_records(records, name), key=_order))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(row[7], []).append((_order(row), row))
    for run in runs.values():
        run.sort()  # already in order, unless its blocks arrived out of turn
    merged: list[tuple] = []
    for row in merge_runs(list(runs.values())):
        merged.append(row)
        if len(merged) == 10_000:
            yield _batch(merged)
            merged = []
    yield _batch(merged)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, in order of URL key, time and page id.

    Rows are those of CAPTURE. Spark deals the index out by ranges of that
    order, so a page with very many captures is spread over tasks, and each
    task merges its share of the archives' runs: about MERGED_TOGETHER captures
    at most.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    index = stored(files.select("path", "content").mapInArrow(_index, CAPTURE))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), index.count() // MERGED_TOGETHER)
    ranged = index.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "position")
    return ranged.mapInArrow(_merge, CAPTURE)
