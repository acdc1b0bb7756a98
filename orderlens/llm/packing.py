"""Packing documents into fixed-length token sequences with little padding.

Documents are cut at full sequences; what remains of them is dealt to a set of
sequences by Karmarkar-Karp differencing, which keeps their lengths near equal.
Each task packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.differencing import divide
from orderlens.llm.tables import read_table
from orderlens.llm.tokens import TextEncoder, default_tokenizer

SEQUENCE_TOKENS = 2_048
MAX_REMAINDER = 512      # longer remainders are cut again, which evens out the sequences
SEQUENCES_AT_ONCE = 128  # sequences that one round of differencing fills
SLACK = 6                # tokens left free per sequence, so that few rounds need one more
PACKED_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def fill_sequences(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequence of each piece, with no sequence above ``capacity``.

    Starts from the fewest sequences that could hold all pieces and takes one
    more whenever the fullest of the near-equal sequences would overflow.
    """
    count = -(-int(lengths.sum()) // capacity)
    while True:
        place = divide(lengths, count)
        if np.bincount(place, weights=lengths, minlength=count).max() <= capacity:
            return place
        count += 1


def _rows(pieces: list[tuple], first: int, place: np.ndarray) -> pa.RecordBatch:
    """Pieces with their sequence and gapless offsets, as one batch."""
    order = np.argsort(place, kind="stable")
    lengths = np.array([pieces[i][2] for i in order], dtype=np.int64)
    sequences = place[order]
    ends = np.cumsum(lengths)
    opened = np.flatnonzero(np.r_[True, sequences[1:] != sequences[:-1]])
    begins = np.repeat((ends - lengths)[opened], np.diff(np.r_[opened, len(order)]))
    doc, start, _, total, ids = zip(*(pieces[i] for i in order), strict=True)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()), "length": lengths,
        "doc_tokens": pa.array(total, pa.int64()), "sequence_id": sequences + first,
        "offset": ends - lengths - begins, "ids": pa.array(ids, pa.binary())})


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Cut and pack every document; one row per piece with its token ``ids``.

    ``ids`` are little-endian unsigned 32-bit values; each document ends with
    id 1, so NULL and empty texts are one id. ``start`` is the piece's position
    in its document, ``offset`` in its sequence. Sequence numbers are unique
    but not gapless. Rows that repeat a doc_id are packed each on their own; a
    NULL doc_id stays NULL, and other columns are dropped.
    """
    path = tokenizer_path or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = TextEncoder(path), TaskContext.get().partitionId() << 33
        full: list[tuple] = []
        waiting: list[tuple] = []
        held = 0
        room = SEQUENCES_AT_ONCE * (SEQUENCE_TOKENS - SLACK)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"].to_pylist()),
                                   strict=True):
                total = len(ids) // 4
                whole = total - total % SEQUENCE_TOKENS
                for start in range(0, whole, SEQUENCE_TOKENS):
                    full.append((doc_id, start, SEQUENCE_TOKENS, total, ids[4 * start:4 * (start + SEQUENCE_TOKENS)]))
                    if len(full) == SEQUENCES_AT_ONCE:
                        yield _rows(full, sequence, np.arange(len(full)))
                        sequence, full = sequence + len(full), []
                start = whole
                while start < total:
                    length = min(total - start, MAX_REMAINDER, room - held)
                    waiting.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)]))
                    start, held = start + length, held + length
                    if held == room:
                        place = fill_sequences(np.array([piece[2] for piece in waiting]))
                        yield _rows(waiting, sequence, place)
                        sequence, waiting, held = sequence + int(place.max()) + 1, [], 0
        if full:
            yield _rows(full, sequence, np.arange(len(full)))
        if waiting:
            yield _rows(waiting, sequence + len(full), fill_sequences(np.array([piece[2] for piece in waiting])))

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return whole.mapInArrow(pack, PACKED_SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
