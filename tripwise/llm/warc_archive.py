"""Web pages as WARC records in ZIP packages, written and read in place.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj``, both stored without further compression.  The reader finds
them through the ZIP central directory, ZIP64 included, reads the index, and then
reads single records by byte range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.session import materialised

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once its records take this many bytes.
PACKAGE_BYTES = 256_000_000
#: Records of about this many compressed bytes are read by one range request.
RANGE_BYTES = 1_000_000
_COMPRESSION = 3


@dataclass(frozen=True)
class Member:
    """A stored file inside a ZIP package."""

    name: str
    start: int
    size: int


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row into packages under ``folder``; returns their ``package`` paths and ``records``.

    Of rows with equal payloads (UTF-8; null is empty), the one with the smallest id
    becomes a response and the others revisits that refer to it.  ``folder`` is a path
    or URI that all workers share.  A retried task writes new packages; only finished
    ones are listed.
    """
    rows = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("rank"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("sha1", F.unhex(F.sha1("html")))
    first = rows.groupBy("sha1").agg(F.min_by("id", "rank").alias("first"))
    marked = rows.drop("rank").join(first, "sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
        record = next(records, None)
        while record is not None:
            path = f"{folder.rstrip('/')}/pages-{uuid.uuid4().hex}.wacz"
            store, name = _open(path)
            store.create_dir(name.rpartition("/")[0], recursive=True)
            index, at = [], 0
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while record is not None and at < PACKAGE_BYTES:
                        packed = _gzip(_record(record, date))
                        data.write(packed)
                        index.append({"url": record["url"], "offset": at, "length": len(packed)})
                        at += len(packed)
                        record = next(records, None)
                package.writestr(INDEX, "".join(f"{json.dumps(x)}\n" for x in index))
            yield pa.record_batch({"package": [path], "records": pa.array([len(index)], pa.int64())})

    return materialised(marked.mapInArrow(write, "package string, records long"), "packages")


def read_packages(spark: SparkSession, packages: DataFrame, parallelism: int | None = None) -> DataFrame:
    """All records of the packages listed in column ``package``.

    Columns: ``page_id`` (text), ``url``, ``record_type``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` and ``refers_to``.  A payload that does not match its digest is an error.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    members = {m.name: m for m in stored_members(file)}
                    index = file.read_at(members[INDEX].size, members[INDEX].start).decode()
                cuts, size = [], 0
                for entry in map(json.loads, index.splitlines()):
                    if not cuts or size > RANGE_BYTES:
                        cuts.append([members[DATA].start + entry["offset"], 0])
                        size = 0
                    cuts[-1][1] += entry["length"]
                    size += entry["length"]
                if cuts:
                    yield pa.record_batch({"package": [path] * len(cuts), "start": [c[0] for c in cuts], "size": [c[1] for c in cuts]})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, name = _open(part["package"])
                with store.open_input_file(name) as file:
                    packed = file.read_at(part["size"], part["start"])
                yield pa.RecordBatch.from_pylist([parse_record(r) for r in _gunzip(packed)], schema=kind)

    kind = pa.schema({"page_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string()})
    spread = packages.select("package").mapInArrow(ranges, "package string, start long, size long")
    spread = spread.repartition(parallelism or spark.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(records, "page_id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string")


def stored_members(file: pa.NativeFile) -> list[Member]:
    """The stored files of a ZIP package, from its central directory alone."""
    size = file.size()
    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        locator = file.read_at(20, tail_start + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the package needs a ZIP64 end record but has none")
        record = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        method, packed, plain, name, extra, comment = struct.unpack("<H8xIIHHH", directory[at + 10 : at + 34])
        header = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        title = directory[at + 46 : at + 46 + name].decode()
        packed, header = _wide(directory[at + 46 + name : at + 46 + name + extra], plain, packed, header)
        at += 46 + name + extra + comment
        if method == 0:
            name, extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members.append(Member(title, header + 30 + name + extra, packed))
    return members


def _wide(extra: bytes, plain: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header offset of a member; fields too small for them refer to the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            values = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4 : at + 4 + length // 8 * 8]))
            plain = next(values) if plain == 0xFFFFFFFF else plain
            packed = next(values) if packed == 0xFFFFFFFF else packed
            header = next(values) if header == 0xFFFFFFFF else header
        at += 4 + length
    return packed, header


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record with an HTTP response inside."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    response = warc["warc-type"] == "response"
    if response and _digest(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"payload of {warc['warc-record-id']} does not match its digest")
    return {
        "page_id": _page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
        "payload": payload if response else None, "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
        "refers_to": _page(warc["warc-refers-to"]) if "warc-refers-to" in warc else None,
    }


def _record(page: dict, date: str) -> bytes:
    payload, response = page["html"].encode(), page["id"] == page["first"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload * response
    fields = {
        "WARC-Type": "response" if response else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page['id'] is None else page['id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(page['sha1'])}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = "".join(page["url"].splitlines())
    if not response:
        fields["WARC-Refers-To"] = f"<urn:page:{page['first']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, colon, value in (line.partition(":") for line in head.decode().split("\r\n")) if colon}


def _page(record_id: str) -> str | None:
    return record_id.removeprefix("<urn:page:").removesuffix(">") or None


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _gzip(record: bytes) -> bytes:
    packer = zlib.compressobj(_COMPRESSION, wbits=31)
    return packer.compress(record) + packer.flush()


def _gunzip(members: bytes) -> Iterator[bytes]:
    while members:
        unpacker = zlib.decompressobj(wbits=31)
        yield unpacker.decompress(members)
        members = unpacker.unused_data


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)
