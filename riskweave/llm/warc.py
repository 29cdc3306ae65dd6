"""Web archives in WARC form, compressed record by record with a dictionary of their own.

Each archive file opens with a skippable frame that holds a Zstandard
dictionary trained on the file's first records; every record follows as a
frame of its own, so readers can start at any of them. A payload that was
archived before is written as a ``revisit`` that names the first record.

Spark's text writer writes the frames: it takes part in the job's commit, so
a lost executor leaves no half or double file, and it reaches every file
system that Spark does. It needs a line separator, and the separator used is
itself an empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root, scratch_path

#: Payload bytes that a file aims at before compression.
FILE_BYTES = 32_000_000
#: Bytes of first records that a file's dictionary is trained on, and its size.
TRAINED_BYTES, DICTIONARY_BYTES = 4_000_000, 64_000
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
#: An empty skippable frame: its magic number and a length of zero.
SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
RECORD_URI = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str | None, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record; with ``first`` it is a revisit of that record and leaves the payload out."""
    digest = payload_digest(payload)
    # Control characters and spaces would end a header line early.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    block = HTTP.format(len(payload)).encode() + (b"" if first is not None else payload)
    head = [("WARC-Type", "revisit" if first is not None else "response"),
            ("WARC-Record-ID", f"<{RECORD_URI}{name if name is not None else 'sha1:' + digest}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if uri:
        head.append(("WARC-Target-URI", uri))
    if first is not None:
        head += [("WARC-Refers-To", f"<{RECORD_URI}{first}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive file: its dictionary, then one frame a record.

    Files with too few records to train on carry no dictionary.
    """
    held, size = [], 0
    for one in records:
        held.append(one)
        size += len(one)
        if size >= TRAINED_BYTES:
            break
    if not held:
        return
    try:
        words = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 20)), held, k=256, d=8)
        yield DICTIONARY_FRAME + struct.pack("<I", len(words)) + words.as_bytes()
        pack = zstandard.ZstdCompressor(level=3, dict_data=words)
    except zstandard.ZstdError:
        pack = zstandard.ZstdCompressor(level=3)
    yield from map(pack.compress, held)
    held.clear()
    yield from map(pack.compress, records)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisited: int = 0, date: str | None = None) -> None:
    """Write one record per row into archive files in the new folder ``path``.

    Of the rows whose payloads are equal and have at least ``least_revisited``
    bytes, the one with the smallest id is a response and the others revisit
    it; repeated rows of that id are all responses, as are rows with a null
    id. Null pages have an empty payload. ``date`` is the time of archiving
    in ISO form, now unless given. Other columns are not archived.
    """
    checkpoint_root(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    sums = rows.select("id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes")).checkpoint()
    firsts = (sums.where((F.col("bytes") >= least_revisited) & F.col("id").isNotNull())
              .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    # Rows are dealt by payload and id together, so copies of one page do not crowd one file.
    place = F.concat_ws(":", "digest", F.col("id").cast("string"))
    later = sums.join(firsts, "digest").where("id > first").select(place.alias("place"), "first").distinct().checkpoint()
    files = max(1, -(-(sums.agg(F.sum("bytes")).first()[0] or 0) // FILE_BYTES))
    placed = rows.withColumn("digest", F.sha1("html")).withColumn("place", place).drop("digest")
    placed = placed.repartition(files, "place")
    # A join that finds its other side empty would deal all pages out a second time.
    joined = (placed.withColumn("first", F.lit(None)) if later.isEmpty()
              else placed.join(later.repartition(files, "place"), "place", "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for name, url, payload, first in zip(*batch.columns):
                    yield record(name.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)

        for frame in frames(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    (joined.select(F.col("id").cast("string"), "url", "html", F.col("first").cast("string"))
     .mapInArrow(write, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file."""
    words, at = None, 0
    if archive[:4] == DICTIONARY_FRAME:
        at = 8 + struct.unpack("<I", archive[4:8])[0]
        words = zstandard.ZstdCompressionDict(archive[8:at])
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(
        io.BytesIO(memoryview(archive)[at:]), read_across_frames=True), 1 << 18)
    while version := plain.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
        head = {}
        while line := plain.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = plain.read(int(head["Content-Length"]))
        plain.read(4)
        yield head, block


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per archived record, checked against its own digest.

    ``record_id`` and ``refers_to`` are the ids given when writing, as text;
    ``payload`` is null for revisits, and for all rows without ``payloads``.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are those of the full payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for head, block in read_records(archive.as_buffer().to_pybytes()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    answered = head["WARC-Type"] == "response"
                    if answered and (length != len(payload) or payload_digest(payload) != digest):
                        raise ValueError(f"{head['WARC-Record-ID']} is damaged")
                    names = [head[k][1:-1].removeprefix(RECORD_URI) if k in head else None
                             for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append({"record_id": names[0], "target_uri": head.get("WARC-Target-URI"),
                                 "record_type": head["WARC-Type"], "refers_to": names[1], "payload_bytes": length,
                                 "payload_digest": digest, "payload": payload if answered and payloads else None})
                    size += len(payload) if payloads else 0
                    if len(rows) >= 5000 or size >= FILE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "record_id string, target_uri string, record_type string, refers_to string, "
              "payload_bytes bigint, payload_digest string, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive every stored page under ``path`` (a new folder in the shared one unless given) and read it back."""
    path = path or scratch_path(spark, "archives")
    write_archives(spark.read.parquet(os.path.join(data_dir, "pages.parquet")), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))
