"""WARC archives of web pages with a two-level capture index.

Writing: each task writes its pages as gzip-compressed WARC records. Equal
payloads of some size are stored once; the other pages refer to that record.
Indexing: the captures are sorted by reversed-host URL key and written as
compressed blocks of lines, with a sparse directory of each block's first key.
Reading: a lookup finds its index file, then its block, then its line by
binary search, and fetches just the bytes of its record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections import OrderedDict
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import files
from orderlens.llm.tables import read_table, stored
from orderlens.session import run_dir

REVISIT_BYTES = 1_000   # smaller payloads are stored every time
BLOCK_LINES = 512       # index lines per compressed block
OPEN_ARCHIVES = 64
ID_OFFSET = 1 << 63     # makes signed identifiers fit a UUID and sort as text
FOOTER = "<Q"           # length of the directory, at the end of an index file
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(33, 127)))
CAPTURES = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
            "payload_digest string, refers_to long")


def capture_key(url: str | None, page_id: int) -> str:
    """Sortable key: the host's labels in reverse, the path and query, the page number, then a hash of the whole URL.

    ``http://blog.example.org/a?b`` starts with ``org,example,blog)/a?b``. URLs
    without a host, or that cannot be split, follow a bare ``)``. The hash tells
    URLs apart that differ elsewhere, such as in their scheme.
    """
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
        rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "") if host else url or ""
    except ValueError:
        host, port, rest = "", "", url or ""
    surt = ",".join(reversed(host.split("."))) + port + ")" + rest
    exact = "-" if url is None else hashlib.sha1(url.encode()).hexdigest()[:16]
    return f"{quote(surt, safe=PRINTABLE)} {page_id + ID_OFFSET:020d} {exact}"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id + ID_OFFSET)}>"


def _page_id(record_id: str) -> int:
    return uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int - ID_OFFSET


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with only the HTTP header."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
              "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe=PRINTABLE),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(level=1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(member: bytes) -> dict:
    """The capture in one gzip member; the digest of a response is computed from its payload."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stored_digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {"record_type": fields["WARC-Type"], "payload": None if revisit else payload,
            "payload_bytes": int(_fields(http)["Content-Length"]) if revisit else len(payload),
            "payload_digest": stored_digest if revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record; returns ``key``, ``file``, ``offset`` and ``length`` of each.

    Of equal payloads with at least REVISIT_BYTES bytes, the page with the
    largest page_id holds the response and the others are revisits. NULL html
    is an empty payload, and a NULL url an empty one; rows without a page_id
    are left out. Rows that repeat a page_id are captures of their own.
    """
    known = (pages.filter("page_id is not null")
             .select(F.col("page_id").cast("long").alias("page_id"), "url",
                     F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
             .withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload"))))
    first = stored(known.filter("digest is not null").groupBy("digest")
                   .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).filter("copies > 1")
                   .select("digest", "response"), "warc-responses")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream, position = "", None, 0
        for batch in batches:
            keys, offsets, lengths = [], [], []
            for page in batch.to_pylist():
                if stream is None:
                    name, stream = files.create(folder, TaskContext.get().partitionId(), "warc.gz")
                refers_to = page["response"] if page["response"] != page["page_id"] else None
                record = warc_record(page["page_id"], page["url"], page["payload"], refers_to, date)
                stream.write(record)
                keys.append(capture_key(page["url"], page["page_id"]))
                offsets.append(position)
                lengths.append(len(record))
                position += len(record)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "file": pa.array([name] * len(keys), pa.string()),
                                              "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})
        if stream is not None:
            stream.close()

    return stored(known.join(first, "digest", "left").select("page_id", "url", "payload", "response")
                  .mapInArrow(write, "key string, file string, offset long, length long"), "warc-captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key into index files; returns ``file`` and ``first`` key of each."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream, position, directory, lines = "", None, 0, [], []

        def flush() -> None:
            nonlocal position
            block = zlib.compress("\n".join(lines).encode(), level=3)
            directory.append((lines[0].rsplit(" ", 1)[0], position, len(block)))
            stream.write(block)
            position += len(block)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    name, stream = files.create(folder, TaskContext.get().partitionId(), "cdx")
                lines.append(f"{row['key']} {row['file']}:{row['offset']}:{row['length']}")
                if len(lines) == BLOCK_LINES:
                    flush()
        if stream is not None:
            if lines:
                flush()
            table = zlib.compress(json.dumps(directory).encode())
            stream.write(table + struct.pack(FOOTER, len(table)))
            stream.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first": [directory[0][0]]})

    return stored(captures.repartitionByRange("key").sortWithinPartitions("key")
                  .mapInArrow(write, "file string, first string"), "warc-index")


class CaptureIndex:
    """Finds captures in one index file."""

    def __init__(self, file: NativeFile) -> None:
        end = file.size() - struct.calcsize(FOOTER)
        length, = struct.unpack(FOOTER, file.read_at(struct.calcsize(FOOTER), end))
        self.file, self.directory = file, json.loads(zlib.decompress(file.read_at(length, end - length)))
        self.firsts = [first for first, _, _ in self.directory]
        self.block, self.keys, self.places = -1, [], []

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every capture with this key, which may fill several blocks."""
        block = max(bisect_left(self.firsts, key) - 1, 0)
        while block < len(self.firsts) and self.firsts[block] <= key:
            if block != self.block:
                _, offset, length = self.directory[block]
                lines = zlib.decompress(self.file.read_at(length, offset)).decode().split("\n")
                self.keys, self.places = zip(*(line.rsplit(" ", 1) for line in lines), strict=True)
                self.block = block
            for place in self.places[bisect_left(self.keys, key):bisect_right(self.keys, key)]:
                name, offset, length = place.rsplit(":", 2)
                yield name, int(offset), int(length)
            block += 1


def read_captures(pages: DataFrame, index: DataFrame, index_folder: str, archive_folder: str) -> DataFrame:
    """Fetch all captures of every (page_id, url) through the index, each once; pages not archived give no row."""
    listed = sorted((row.first, row.file) for row in index.select("first", "file").collect())  # one row per index file
    firsts, names = [first for first, _ in listed], [name for _, name in listed]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [capture_key(row["url"], row["page_id"]) for row in batch.to_pylist()]
            at = np.array([bisect_right(firsts, key) - 1 for key in keys], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(keys, pa.string()), *batch.columns],
                                             names=["at", "key", "page_id", "url"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found_in, archives = -1, None, OrderedDict()
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if row["at"] != at:
                    at, found_in = row["at"], CaptureIndex(files.open_file(index_folder, names[row["at"]]))
                for name, offset, length in found_in.find(row["key"]):
                    if name not in archives:
                        if len(archives) == OPEN_ARCHIVES:
                            archives.popitem(last=False)[1].close()
                        archives[name] = files.open_file(archive_folder, name)
                    archives.move_to_end(name)
                    record = parse_record(archives[name].read_at(length, offset))
                    captures.append({"page_id": row["page_id"], "url": row["url"]} | record)
                    if len(captures) == 200:
                        yield pa.RecordBatch.from_pylist(captures, schema=layout)
                        captures = []
            yield pa.RecordBatch.from_pylist(captures, schema=layout)

    layout = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    asked = pages.filter("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url").distinct()
    routed = asked.mapInArrow(route, "at int, key string, page_id long, url string").filter("at >= 0")
    return routed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(fetch, CAPTURES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index them, and read every one back through the index."""
    pages = read_table(spark, data_dir, "pages")
    archive_folder, index_folder = run_dir(spark, "warc"), run_dir(spark, "warc-index")
    index = write_index(write_archives(pages, archive_folder), index_folder)
    return read_captures(pages, index, index_folder, archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
