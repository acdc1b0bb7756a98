"""An inverted index of byte trigrams, and the Boolean trigram queries of regular expressions.

The index consists of segments, each over a slice of the documents: per trigram
the places in the slice that hold it. Segments are written where the documents
lie, so nothing is shuffled and no trigram's list outgrows its slice. Letters A
to Z are indexed in lower case.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.session import run_dir

MOST_STRINGS = 256  # strings that a stretch of a pattern may spell before it is cut
DOC_IDS = -1        # stands in the trigram column of the row with a segment's doc_ids
INDEX = "segment long, trigram int, places binary"

# All clauses must hold; of a clause's alternatives, one; of an alternative's trigrams, all.
Query = list[list[frozenset[int]]]


# ---------------------------------------------------------------- queries

def _spelled(node: tuple) -> set[str] | None:
    """Every string that one part of a parsed pattern can match; None if there are too many to list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}
    if kind is op.SUBPATTERN:
        return _spelled_all(value[3])
    if kind is op.BRANCH:
        branches = [_spelled_all(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4:
        once, found = _spelled_all(value[2]), set()
        for times in range(value[0], value[1] + 1):
            if once is None or len(once) ** times > MOST_STRINGS:
                return None
            found |= {"".join(parts) for parts in product(once, repeat=times)}
        return found
    return None


def _spelled_all(nodes: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _spelled(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _clause(strings: set[str]) -> list[frozenset[int]] | None:
    """The trigrams of each string, without alternatives that another one implies; None if a string has none."""
    sets = set()
    for string in strings:
        data = string.encode().lower()
        sets.add(frozenset(int.from_bytes(data[i:i + 3], "big") for i in range(len(data) - 2)))
    return None if frozenset() in sets else [s for s in sets if not any(other < s for other in sets)]


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """What every text with a match must hold. An empty query says nothing: such patterns need a full scan.

    The pattern is read as stretches that spell a few strings each, cut where
    anything may stand. Case may differ only in A to Z (``re.ASCII``).
    """
    clauses, run = [], {""}

    def close(after: set[str]) -> None:
        nonlocal run
        clauses.append(_clause(run))
        run = after

    def read(nodes: Sequence[tuple]) -> None:
        nonlocal run
        for node in nodes:
            kind, value = node
            strings = _spelled(node)
            if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
                run = {a + b for a in run for b in strings}
            elif kind is op.SUBPATTERN:
                read(value[3])
            elif strings is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                read(value[2])
                close({""})
            else:
                close(strings or {""})

    read(_parser.parse(pattern, flags))
    close({""})
    return [clause for clause in clauses if clause]


# ---------------------------------------------------------------- index

def _postings(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The distinct trigrams of a slice of texts, ascending, and the packed gaps between the places of each."""
    text = pc.ascii_lower(text).cast(pa.large_string())
    starts = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    found = [np.zeros(0, np.uint64)]
    for place, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
        if end - start > 2:
            own = data[start:end].astype(np.uint32)
            found.append(np.unique(own[:-2] << 16 | own[1:-1] << 8 | own[2:]).astype(np.uint64) << np.uint64(16) | np.uint64(place))
    held = np.sort(np.concatenate(found))
    trigram, place = (held >> np.uint64(16)).astype(np.int32), (held & np.uint64(0xFFFF)).astype("<u2")
    first = np.flatnonzero(np.diff(trigram, prepend=-1))
    gaps = np.diff(place, prepend=np.uint16(0))
    gaps[first] = place[first]
    ends = np.r_[first, len(held)].astype(np.int32) * 2
    return trigram[first], pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(gaps)])


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of all documents' whole texts: one row per segment and trigram, and one with its doc_ids.

    Rows without a doc_id are left out, since a search could not name them.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text")):
            trigrams, places = _postings(batch["text"])
            ids = batch["doc_id"].to_numpy().astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(trigrams) + 1, first + number)), pa.array(np.r_[np.int32(DOC_IDS), trigrams]),
                 pa.concat_arrays([pa.array([ids]), places])], names=["segment", "trigram", "places"])

    path = posixpath.join(run_dir(docs.sparkSession, "trigrams"), "rows")
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    known.mapInArrow(index, INDEX).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def matching(query: Query, places: dict[int, bytes], size: int) -> np.ndarray:
    """Which of a segment's ``size`` places satisfy the query, by intersecting and uniting their lists."""
    def holds(trigram: int) -> np.ndarray:
        found = np.zeros(size, dtype=bool)
        found[np.cumsum(np.frombuffer(places.get(trigram, b""), "<u2"), dtype=np.int64)] = True
        return found

    kept = np.ones(size, dtype=bool)
    for clause in query:
        kept &= np.logical_or.reduce([np.logical_and.reduce([holds(t) for t in alternative]) for alternative in clause])
    return kept


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """``doc_id`` and ``found`` of the documents that satisfy any query; bit i of ``found`` stands for query i.

    Only the lists of the queries' trigrams are read, segment by segment.
    """
    wanted = sorted({t for query in queries for clause in query for alternative in clause for t in alternative})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        places = dict(zip(rows["trigram"], rows["places"]))
        ids = np.frombuffer(places[DOC_IDS], "<i8")
        found = np.zeros(len(ids), dtype=np.int64)
        for bit, query in enumerate(queries):
            found |= matching(query, places, len(ids)).astype(np.int64) << bit
        return pd.DataFrame({"doc_id": ids[found > 0], "found": found[found > 0]})

    hits = index.filter(F.col("trigram").isin(DOC_IDS, *wanted)).groupBy("segment").applyInPandas(search, "doc_id long, found long")
    return hits.groupBy("doc_id").agg(F.bit_or("found").alias("found"))
