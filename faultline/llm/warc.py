"""Web archives (WARC) with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from the archive's
first records; every record is a frame of its own, compressed with that dictionary. Of the
pages with the same payload one becomes a ``response`` record, the others ``revisit`` records
that refer to it and carry no payload.

Spark's own file writer stores the archives, so that they can go to any file system it knows
and a lost executor leaves no half-written file. That writer ends each row with a separator;
the rows end with an empty skippable frame, whose last zero byte is the separator. Readers of
Zstandard skip such frames.

Null payloads count as empty. Pages without an id refer to the response like others. Pages
that share the response's id and payload are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 110 << 10
FIELDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string,"
          " refers_to long")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records' own first bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive of some records: the dictionary's frame, then a frame for each record."""
    first, size = [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
    while first:
        yield compressor.compress(first.pop(0))
    for data in records:
        yield compressor.compress(data)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into archives under ``path``.

    Payloads of ``min_bytes`` and more that are equal are stored once, in the page with the
    largest id.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (rows.where(F.length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1"))
    rows = rows.join(stored.select("digest", "response"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                columns = (batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))
                for page_id, url, payload, digest, refers_to in zip(*columns, strict=True):
                    name = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    yield record(page_id.as_py(), url.as_py(), payload.as_py(), name, refers_to.as_py())

        for frame in frames(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame + EMPTY_FRAME[:-1]], pa.binary())], ["value"])

    (rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\x00").text(path))


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive that starts with its dictionary."""
    head = archive.read(8)
    if not head:
        return
    magic, size = struct.unpack("<II", head)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(archive.read(size))
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        archive, read_across_frames=True), 1 << 18)
    while line := reader.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with its version")
        headers = {}
        while (line := reader.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = reader.read(int(headers["content-length"]))
        reader.read(4)
        yield headers, block


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(headers: dict[str, str], block: bytes) -> dict:
    """The columns of ``FIELDS`` of one record; a response whose payload doesn't match its digest is an error."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    response = headers["warc-type"] == "response"
    if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
    return {"page_id": _page(headers["warc-record-id"]), "url": headers["warc-target-uri"],
            "payload": payload if response else None, "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["warc-type"], "refers_to": _page(headers.get("warc-refers-to"))}


def read_archives(spark, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, with the columns of ``FIELDS``.

    ``payloads=False`` leaves the payload column null.
    """
    fields = [f.split()[0] for f in FIELDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in rows], t) for n, t in zip(fields, types, strict=True)], fields)

        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in read_records(io.BytesIO(content.as_buffer())):
                    rows.append(parse(headers, block) | ({} if payloads else {"payload": None}))
                    if len(rows) == 256:
                        yield out(rows)
                        rows = []
                yield out(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, FIELDS)
