"""Token ids in compressed plane files, in the order of the documents.

A file holds blocks of 65,536 ids. Each block is transposed into its four byte
planes, and each plane is compressed with zstandard on its own: the high bytes
of most ids are alike and almost vanish. Behind the blocks lie an index of
their positions and a table of the documents, so a reader can fetch any range
of ids without touching the rest of the file.

Layout: the magic word, the compressed planes, the block index (for each block
four plane lengths, as unsigned 32-bit integers), the document table (an Arrow
stream of ``doc_id`` and ``n_tokens``), then the number of ids and the lengths
of both tables as unsigned 64-bit integers.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import files
from orderlens.llm.tables import read_table, stored
from orderlens.llm.tokens import TextEncoder, default_tokenizer
from orderlens.session import run_dir

MAGIC = b"IDPLANE1"
BLOCK_IDS = 65_536
PLANES = 4
FOOTER = struct.Struct("<QQQ")
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class PlaneWriter:
    """Writes documents one after another, holding one block in memory."""

    def __init__(self, stream: NativeFile) -> None:
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=1)
        self.waiting, self.held, self.total = [], 0, 0
        self.lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []
        stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.total += len(ids) // 4
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 4 * BLOCK_IDS:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % (4 * BLOCK_IDS)
            for start in range(0, whole, 4 * BLOCK_IDS):
                self._block(data[start:start + 4 * BLOCK_IDS])
            self.waiting, self.held = [data[whole:]], len(data) - whole

    def _block(self, ids: bytes) -> None:
        for plane in np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(-1, PLANES).T):
            packed = self.packer.compress(plane.tobytes())
            self.stream.write(packed)
            self.lengths.append(len(packed))

    def close(self) -> None:
        if self.held:
            self._block(b"".join(self.waiting))
        index = np.array(self.lengths, dtype="<u4").tobytes()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, DOCUMENTS) as table:
            table.write_table(pa.table([self.doc_ids, self.counts], schema=DOCUMENTS))
        documents = sink.getvalue().to_pybytes()
        self.stream.write(index + documents + FOOTER.pack(self.total, len(index), len(documents)))
        self.stream.close()


class PlaneReader:
    """Reads documents or any range of ids through the block index."""

    def __init__(self, file: NativeFile) -> None:
        self.file = file
        end = file.size() - FOOTER.size
        self.total, index, documents = FOOTER.unpack(file.read_at(FOOTER.size, end))
        lengths = np.frombuffer(file.read_at(index, end - documents - index), "<u4").astype(np.int64)
        self.lengths = lengths.reshape(-1, PLANES)
        self.starts = len(MAGIC) + np.r_[0, np.cumsum(self.lengths.sum(axis=1))]
        self.documents = pa.ipc.open_stream(file.read_at(documents, end - documents)).read_all()
        self.unpacker = zstandard.ZstdDecompressor()
        self.last: tuple[int, bytes] = (-1, b"")

    def _block(self, number: int) -> bytes:
        if self.last[0] != number:
            data = self.file.read_at(int(self.lengths[number].sum()), int(self.starts[number]))
            cuts = np.r_[0, np.cumsum(self.lengths[number])]
            planes = [self.unpacker.decompress(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            stacked = np.frombuffer(b"".join(planes), np.uint8).reshape(PLANES, -1)
            self.last = number, np.ascontiguousarray(stacked.T).tobytes()
        return self.last[1]

    def read(self, start: int, count: int) -> bytes:
        """``count`` ids from position ``start``, as little-endian unsigned 32-bit integers."""
        found = []
        while count:
            block, offset = divmod(start, BLOCK_IDS)
            part = self._block(block)[4 * offset:4 * (offset + count)]
            found.append(part)
            start, count = start + len(part) // 4, count - len(part) // 4
        return b"".join(found)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending doc_id order.

    NULL and empty texts give only the end id; a NULL doc_id comes first, and
    rows that repeat a doc_id follow each other. Returns the finished files in
    order: ``file``, ``number``, ``n_docs`` and ``first_id``, the count of ids
    in all files before it.
    """
    path = tokenizer_path or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = TextEncoder(path), None, ""
        number = TaskContext.get().partitionId()
        for batch in batches:
            if writer is None and batch.num_rows:
                name, stream = files.create(folder, number, "ids")
                writer = PlaneWriter(stream)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"].to_pylist()),
                                   strict=True):
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "number": pa.array([number], pa.int32()),
                                              "n_docs": [len(writer.counts)], "n_ids": [writer.total]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = stored(ordered.mapInArrow(write, "file string, number int, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.select("file", "number", "n_docs", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))


def read_token_files(listed: DataFrame, folder: str) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start``, ``n_tokens`` and their ``ids``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_file(folder, row["file"]) as file:
                reader, position = PlaneReader(file), 0
                for part in reader.documents.to_batches(max_chunksize=1_000):
                    starts, ids = [], []
                    for count in part["n_tokens"].to_pylist():
                        starts.append(row["first_id"] + position)
                        ids.append(reader.read(position, count))
                        position += count
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"], "start": pa.array(starts, pa.int64()),
                        "n_tokens": part["n_tokens"], "ids": pa.array(ids, pa.binary())})

    return (listed.repartition(max(1, listed.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and sum up each one's ids."""
    folder = run_dir(spark, "token-ids")
    listed = stored(write_token_files(read_table(spark, data_dir, "documents"), folder), "token-file-list")
    return read_token_files(listed, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
