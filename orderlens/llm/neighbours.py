"""Nearest neighbours by inner product with an adaptive dimension scan.

Vectors get one more component that gives all of them the same length, so the
largest inner product is the smallest distance. They are rotated at random and
kept in lists around centres. Within each probed list a query reads the
rotated vectors in blocks of columns; after every block a hypothesis test on
the partial distance drops the candidates that will not be among the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table, stored

NEIGHBOURS = 20
QUERY_EVERY = 20          # vectors whose id is divisible by this are the queries
SAMPLE_VECTORS = 16_384   # vectors that centres and probes are fitted on, or this many per list if that is more:
SAMPLE_PER_LIST = 8
LIST_VECTORS = 1_000      # vectors a list should hold, more only where there are more lists than that
DISTANCES = 4 << 20       # distances to centres held at once
TARGET_RECALL = 0.98      # share of a sample's true neighbours that the probed lists must hold
BLOCK_ROWS = 4_096        # candidates and queries that meet in one task
QUERY_BLOCK = 64          # of these queries, measured together
COLUMN_BLOCK = 16
FEW_PAIRS = 0.1           # share of pairs below which each is measured on its own
CAUTION = 2.1             # width of the test in standard errors; larger drops fewer candidates


@dataclass
class VectorIndex:
    """What every task needs: the common length, the rotation, the centres, and how many lists to probe."""

    reach: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the component that evens out their lengths (0 for queries)."""
        spare = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.reach - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, spare]) @ self.rotation

    def distances(self, placed: np.ndarray) -> np.ndarray:
        """Squared distances to all centres, less the row's own square."""
        return (self.centres ** 2).sum(axis=1) - 2 * placed @ self.centres.T

    def rows_at_once(self) -> int:
        return max(1, DISTANCES // len(self.centres))

    def own_list(self, placed: np.ndarray) -> np.ndarray:
        """The list of the nearest centre of each row."""
        step = self.rows_at_once()
        return np.concatenate([self.distances(placed[i:i + step]).argmin(axis=1) for i in range(0, len(placed), step)])

    def nearest_lists(self, placed: np.ndarray) -> np.ndarray:
        """All lists of each row, the nearest centre first."""
        return np.argsort(self.distances(placed), axis=1, kind="stable")


def list_count(vectors: int) -> int:
    """How many lists to keep: one per LIST_VECTORS, and beyond LIST_VECTORS lists the square root of the number of vectors.

    Finding a list and reading it then cost about the same, however large the table.
    """
    return min(vectors // LIST_VECTORS, math.isqrt(vectors)) + 1


def fit_index(sample: np.ndarray, reach: float, lists: int) -> VectorIndex:
    """Fit centres by k-means, and the probes that reach TARGET_RECALL on the sample."""
    rng = np.random.default_rng(4)
    size = sample.shape[1] + 1
    index = VectorIndex(reach, np.linalg.qr(rng.standard_normal((size, size)))[0], np.zeros((1, size)), 1)
    placed = index.place(sample)
    index.centres = placed[rng.choice(len(placed), min(lists, len(placed)), replace=False)]
    for _ in range(10):
        owner = index.own_list(placed)
        counts = np.bincount(owner, minlength=len(index.centres))
        sums = np.zeros_like(index.centres)
        np.add.at(sums, owner, placed)
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres)
    owner = index.own_list(placed)
    asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :min(NEIGHBOURS, len(sample) - 1)]
    ranks = np.argsort(index.nearest_lists(index.place(sample[asked], query=True)), axis=1)
    needed = np.sort(np.take_along_axis(ranks, owner[best], axis=1).ravel())
    index.probes = int(needed[int(TARGET_RECALL * (len(needed) - 1))]) + 1 if len(needed) else 1
    return index


def scan(queries: np.ndarray, rows: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the queries and rows whose squared distance may be within the query's limit.

    After each block of columns only those pairs stay whose distance, scaled up
    from the columns read so far, may still be small enough. All pairs are
    measured together until few are left, then each on its own.
    """
    size, end = rows.shape[1], 0
    partial, stay = np.zeros((len(queries), len(rows))), np.ones((len(queries), len(rows)), dtype=bool)
    slack = 1e-9 * ((queries ** 2).sum(axis=1) + (rows ** 2).sum(axis=1).max(initial=0))  # rounding of the products below

    def bound(columns: int) -> np.ndarray:
        margin = 1.0 if columns == size else (1 + CAUTION / np.sqrt(columns)) ** 2
        return (limits * margin + slack) * (columns / size)

    while end < size and np.count_nonzero(stay) > FEW_PAIRS * stay.size:
        start, end = end, min(end + COLUMN_BLOCK, size)
        ask, row = queries[:, start:end], rows[:, start:end]
        partial += (ask ** 2).sum(axis=1)[:, None] + (row ** 2).sum(axis=1) - 2 * (ask @ row.T)
        stay &= partial <= bound(end)[:, None]
    asked, near = np.nonzero(stay)
    partial = partial[asked, near]
    while end < size and len(near):
        start, end = end, min(end + COLUMN_BLOCK, size)
        partial += ((queries[asked, start:end] - rows[near, start:end]) ** 2).sum(axis=1)
        kept = partial <= bound(end)[asked]
        asked, near, partial = asked[kept], near[kept], partial[kept]
    return asked, near


def nearest_rows(index: VectorIndex, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray,
                 rows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores of each query's ``wanted`` best rows that score ``least`` or more.

    NaN in ``least`` means that nothing is known yet. The first rows are
    measured in full: they tighten the limit, and the test never drops them.
    """
    first = min(len(rows), 4 * wanted)
    scores = queries @ rows[:first].T
    scores[query_ids[:, None] == ids[:first]] = -np.inf
    least = np.where(np.isnan(least), -np.inf, least)
    if first >= wanted:
        least = np.maximum(least, np.partition(scores, first - wanted, axis=1)[:, first - wanted])
    lengths = (queries ** 2).sum(axis=1) + index.reach
    asked, near = scan(index.place(queries, query=True), index.place(rows[first:]), lengths - 2 * least)
    sure = np.nonzero(scores >= (least - 1e-9 * lengths)[:, None])
    asked, near = np.r_[sure[0], asked], np.r_[sure[1], near + first]
    other = query_ids[asked] != ids[near]
    asked, near = asked[other], near[other]
    exact = np.concatenate([np.zeros(0), *((queries[asked[i:i + BLOCK_ROWS]] * rows[near[i:i + BLOCK_ROWS]]).sum(axis=1)
                                           for i in range(0, len(near), BLOCK_ROWS))])
    order = np.lexsort((ids[near], -exact, asked))
    place = np.arange(len(order)) - np.searchsorted(asked[order], asked[order])
    best = order[place < wanted]
    return query_ids[asked[best]], ids[near[best]], exact[best]


def _matrix(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (packed doubles) and its squared ``length`` of the rows that take part.

    Left out are NULL and zero vectors, those with NULL or non-finite
    components, those whose length is not the most common one, and rows
    without a vec_id.
    """
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    good = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, "<f8") for v in batch["embedding"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                                              "length": pa.array([float((v ** 2).sum()) for v in vectors], pa.float64())})

    return good.filter(F.size("embedding") == F.lit(usual.n if usual else 0)).mapInArrow(pack, "vec_id long, vector binary, length double")


def nearest_neighbours(vectors: DataFrame, wanted: int = NEIGHBOURS) -> DataFrame:
    """The ``wanted`` nearest found for every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every usable vector is indexed; equal scores rank by vec_id. Rows that
    repeat a vec_id are candidates each, but never for their own id.
    A query's nearest lists are searched first. Of the others, only vectors
    that beat the last of its neighbours so far are passed on.
    """
    usable = stored(usable_vectors(vectors), "vectors")
    count, reach = usable.agg(F.count("*"), F.max("length")).first()
    if not count:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    lists = list_count(count)
    picked = usable.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE_VECTORS, SAMPLE_PER_LIST * lists)).toArrow()
    index = fit_index(_matrix(picked["vector"].to_pylist()), reach, lists)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = index.own_list(index.place(_matrix(batch["vector"].to_pylist())))
                yield pa.RecordBatch.from_pydict({"list": lists.astype(np.int32), "vec_id": batch["vec_id"],
                                                  "vector": batch["vector"]})

    members = stored(usable.mapInArrow(assign, "list int, vec_id long, vector binary"), "vector-lists")
    held = np.zeros(len(index.centres), dtype=np.int64)
    for row in members.groupBy("list").count().collect():  # one row per list
        held[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, index.rows_at_once()):
                batch = whole.slice(start, index.rows_at_once())
                lists = index.nearest_lists(index.place(_matrix(batch["vector"].to_pylist()), query=True))
                filled = (np.cumsum(held[lists], axis=1) <= wanted).sum(axis=1) + 1  # lists until enough vectors
                place = np.arange(lists.shape[1])
                use = place < np.maximum(filled, index.probes)[:, None]
                early = place < np.maximum(filled, np.ceil(np.sqrt(index.probes)))[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[use].astype(np.int32)), *(batch[c].take(pa.array(np.nonzero(use)[0])) for c in (0, 1)),
                     pa.array(early[use])], names=["list", "vec_id", "vector", "early"])

    queries = stored(usable.select("vec_id", "vector").filter(F.col("vec_id") % QUERY_EVERY == 0).dropDuplicates(["vec_id"])
                     .mapInArrow(probe, "list int, vec_id long, vector binary, early boolean"), "vector-probes")

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            ids, plain = rows["vec_id"].to_numpy(), _matrix(list(rows["vector"]))
            for start in range(0, len(asked), QUERY_BLOCK):
                part = asked.iloc[start:start + QUERY_BLOCK]
                found.append(nearest_rows(index, part["vec_id"].to_numpy(), _matrix(list(part["vector"])),
                                          part["least"].to_numpy(dtype=float), ids, plain, wanted))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    def search_lists(asked: DataFrame) -> DataFrame:
        """Each list's best vectors for the queries that probe it; large lists meet their queries in blocks."""
        parts = (members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
                 .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asks")), "list"))

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            """Cut a list's rows into parts and copy each to all parts of the other side."""
            return (rows.join(F.broadcast(parts), "list")
                    .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("parts", "asks")
                    .groupBy("list", "part", "ask"))

        return (dealt(asked, "ask", "part").cogroup(dealt(members, "part", "ask"))
                .applyInPandas(search, "query_id long, vec_id long, score double"))

    def best(found: DataFrame) -> DataFrame:
        ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= wanted)
                .select("query_id", "rank", "vec_id", "score"))

    near = stored(best(search_lists(queries.filter("early").select("list", "vec_id", "vector", F.lit(None).cast("double").alias("least")))),
                  "near-vectors")
    last = near.filter(F.col("rank") == wanted).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = search_lists(queries.filter("not early").join(last, "vec_id", "left").select("list", "vec_id", "vector", "least"))
    return best(near.drop("rank").unionByName(others))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest embeddings of every twentieth embedding, searched among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
