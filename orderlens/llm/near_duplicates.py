"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least 0.8. The steps:

1. Documents with equal shingle sets form a class; one signature stands for it.
2. A signature has 48 entries of 16 bits. Pairs that differ in at most 23
   entries are wanted: of 12 chunks with four entries each, at least one then
   has at most one error. Every chunk is indexed once per possible error
   position, with that entry left out, so such pairs always share an index key.
   (A pair at similarity 0.8 differs in more than 23 entries once in 200,000.)
3. Classes within that distance, directly or through others, form a family.
4. Inside a family the full shingle sets decide which documents are linked.

Index keys and families of any size are compared in blocks of bounded size,
and only links that connect something are passed on, never all pairs. In a
large family every block first meets a few representatives. Only texts that
this leaves apart from the family's main group are then compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.tables import broadcast_if_small, join_uneven, read_table, stored

SHINGLE_WORDS = 5      # unless a caller asks for another size
ENTRIES, CHUNK = 48, 4
MAX_DISTANCE = 2 * ENTRIES // CHUNK - 1
KEY_BLOCK = 16_384     # members of one index key compared in one task
FAMILY_BLOCK = 2_048   # shingle sets compared in one task,
FAMILY_BYTES = 1 << 25  # or fewer if their texts are longer than this together
REPRESENTATIVES = 4    # texts of a large family that all its blocks meet
ROW = "_near_duplicate_row"  # column with the stored number of each row
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, ENTRIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words lie between ASCII white space, with A to Z lower-cased. Fewer words
    than ``size`` count as one shingle; without words the set is empty.
    """
    words = (text or b"").lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = hashes[:n].copy()
    for i in range(1, size):
        mixed *= MIX
        mixed ^= mixed >> np.uint64(31)
        mixed += hashes[i:n + i]
    mixed *= MIX
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """The 16-bit entries of the smallest hash under each of 48 permutations."""
    lowest = np.full(ENTRIES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4_096):
        part = shingles[None, start:start + 4_096] * FACTORS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return ((lowest >> np.uint64(16)) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, lengths, digests, signatures = [], [], [], []
        for text in batch["text"].to_pylist():
            shingles = shingle_set(text, shingle_words)
            sizes.append(len(shingles))
            lengths.append(len(text or b""))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_pydict({
            ROW: batch[ROW], "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "bytes": pa.array(lengths, pa.int64()),
            "digest": pa.array(digests, pa.binary()), "signature": pa.array(signatures, pa.binary())})


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per chunk and left-out entry: its number above the three other entries."""
    for batch in batches:
        if not batch.num_rows:
            continue
        entries = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(-1, ENTRIES).astype(np.int64)
        keys = np.empty((batch.num_rows, ENTRIES), dtype=np.int64)
        for slot in range(ENTRIES):
            first = slot - slot % CHUNK
            rest = [i for i in range(first, first + CHUNK) if i != slot]
            keys[:, slot] = slot << 48 | entries[:, rest[0]] << 32 | entries[:, rest[1]] << 16 | entries[:, rest[2]]
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys.ravel()), "id": pa.array(
            np.repeat(batch["id"].to_numpy(zero_copy_only=False), ENTRIES))})


def _meeting(rows: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each (key, block, block) together, one after another."""
    return rows.repartition(key, "_a", "_b").sortWithinPartitions(key, "_a", "_b", "id")


def _in_blocks(rows: DataFrame, key: str, members: str, block: int) -> DataFrame:
    """Deal rows that share ``key`` into pairs of blocks, so any two rows meet in a bounded group.

    Keys with up to ``block`` members stay one group. Larger ones are cut into
    parts by a hash of ``id``, and each two parts form a group.
    """
    parts = F.ceil(F.col(members) / F.lit(block)).cast("int")
    part = F.pmod(F.xxhash64("id", F.lit(7)), parts).cast("int")
    return _meeting(rows.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
                    .withColumn("_a", F.least("_part", "_other")).withColumn("_b", F.greatest("_part", "_other"))
                    .drop(members, "_part", "_other"), key)


def _groups(batches: Iterator[pa.RecordBatch], key: str, value: str) -> Iterator[tuple[np.ndarray, list]]:
    """Ids and values of each run of equal (key, block, block) in sorted batches."""
    last, ids, values = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in (key, "_a", "_b")])
        starts = np.flatnonzero(np.r_[True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)])
        own_ids, own_values = batch["id"].to_numpy(zero_copy_only=False), batch[value].to_pylist()
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
            mark = tuple(marks[:, start])
            if mark != last:
                if len(values) > 1:
                    yield np.concatenate(ids), values
                last, ids, values = mark, [], []
            ids.append(own_ids[start:end])
            values.extend(own_values[start:end])
    if len(values) > 1:
        yield np.concatenate(ids), values


def _links(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Batches of links (a, b) from arrays of both ends."""
    a, b, size = [], [], 0
    for left, right in found:
        a.append(left)
        b.append(right)
        size += len(left)
        if size > 50_000:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})
            a, b, size = [], [], 0
    if size:
        yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_signatures(ids: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows within ``MAX_DISTANCE`` of each other, directly or through others."""
    left, a, b = np.arange(len(ids)), [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = (entries[left] != entries[queue.pop()]).sum(axis=1) <= MAX_DISTANCE
            if near.any():
                hits, left = left[near], left[~near]
                queue.extend(hits)
                a.append(ids[hits])
                b.append(np.full(len(hits), ids[root]))
    none = np.zeros(0, dtype=np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def _link_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _links(near_signatures(ids, np.frombuffer(b"".join(values), "<u2").reshape(-1, ENTRIES))
                      for ids, values in _groups(batches, "key", "signature"))


def similar_sets(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets with 100 * intersection >= 80 * union.

    An inverted index of the shared shingles gives each set's exact overlap
    with all others at once.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], token[shared]
    by_token = np.argsort(token, kind="stable")
    holders, first = owner[by_token], np.searchsorted(token[by_token], np.arange(len(count) + 1))
    own = np.searchsorted(owner, np.arange(len(sets) + 1))
    group = np.arange(len(sets))
    a, b = [], []
    for i in range(len(sets)):
        mine = token[own[i]:own[i + 1]]
        if 100 * len(mine) < 80 * sizes[i]:
            continue
        overlap = np.bincount(np.concatenate([holders[first[t]:first[t + 1]] for t in mine]), minlength=len(sets))
        linked = np.flatnonzero(100 * overlap >= 80 * (sizes + sizes[i] - overlap))
        others = np.unique(group[linked])
        for other in others[others != group[i]]:
            a.append(ids[i])
            b.append(ids[other])
            group[group == other] = group[i]
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _link_texts(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    yield from _links(similar_sets(ids, [shingle_set(text, shingle_words) for text in texts])
                      for ids, texts in _groups(batches, "family", "text"))


def _blocks(members: Column, size: Column) -> Column:
    """Blocks that hold so many texts with so many bytes in all."""
    return F.greatest(F.ceil(members / FAMILY_BLOCK), F.ceil(size / FAMILY_BYTES)).cast("int")


def _block_of(salt: int, blocks: str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.col(blocks)).cast("int")


def _first_seats(members: DataFrame) -> DataFrame:
    """Every member in a block of its family, and the representatives in all of them."""
    sample = F.array(*(F.min(F.struct(F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(REPRESENTATIVES)))
    shown = (members.filter("blocks > 1").groupBy("family").agg(sample.alias("sample"), F.max("blocks").alias("blocks"))
             .select("family", F.explode("sample").alias("id"), "blocks")
             .select("id", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_a")))
    return members.select("id", "family", F.col("block").alias("_a")).unionByName(shown).distinct().withColumn("_b", F.lit(0))


def _second_seats(members: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks in which the texts outside a large family's main group meet the whole family."""
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    large = stored(members.filter("blocks > 1").join(groups, "id", "left")
                   .withColumn("group", F.coalesce("group", "id")), "large-families")
    sizes = large.groupBy("family", "group").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    main = F.max(F.struct("n", "group", "bytes"))
    split = (sizes.groupBy("family").agg(F.sum("n").alias("members"), F.sum("bytes").alias("size"), main.alias("main"))
             .filter(F.col("members") > F.col("main.n"))
             .select("family", "members", F.col("main.group").alias("main"),
                     _blocks(F.col("members") - F.col("main.n"), F.col("size") - F.col("main.bytes")).alias("apart")))
    facing = join_uneven(large.drop("bytes"), split, "family", "members", large.count())
    everyone = facing.select("id", "family", F.col("block").alias("_a"),
                             F.explode(F.sequence(F.lit(0), F.col("apart") - 1)).alias("_b"))
    others = facing.filter(F.col("group") != F.col("main")).select(
        "id", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_a"), _block_of(8, "apart").alias("_b"))
    return everyone.unionByName(others).distinct()


def _text_links(whole: DataFrame, families: DataFrame, shingle_words: int) -> DataFrame:
    """Links between the texts of each family, enough to connect all that are similar.

    ``families`` has the ``id``, ``family`` and text ``bytes`` of each member.
    """
    def compare(seats: DataFrame) -> DataFrame:
        texts = whole.select(F.col(ROW).alias("id"), "text").join(broadcast_if_small(stored(seats, "seats")), "id")
        return stored(_meeting(texts, "family").select("family", "_a", "_b", "id", "text")
                      .mapInArrow(partial(_link_texts, shingle_words=shingle_words), "a long, b long"), "text-links")

    sizes = families.groupBy("family").agg(F.count("*").alias("members"), _blocks(F.count("*"), F.sum("bytes")).alias("blocks"))
    members = stored(join_uneven(families, sizes, "family", "members", families.count())
                     .withColumn("block", _block_of(7, "blocks")).drop("members"), "family-blocks")
    links = compare(_first_seats(members))
    if members.filter("blocks > 1").isEmpty():
        return links
    return links.unionByName(compare(_second_seats(members, links)))


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, stored so that every later use sees the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _with_smallest(components: DataFrame) -> DataFrame:
    """``id`` and ``family`` of every node of a component, its smallest included."""
    return components.select(F.col("node").alias("id"), F.col("component").alias("family")).unionByName(
        components.select(F.col("component").alias("id"), F.col("component").alias("family")).distinct())


def _grouped(numbered: DataFrame, shingle_words: int) -> DataFrame:
    """Row number, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of numbered rows."""
    whole = numbered.select(ROW, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(whole.mapInArrow(partial(_sign, shingle_words=shingle_words),
                                     f"{ROW} long, doc_id long, n_shingles long, bytes long, digest binary, signature binary"), "signatures")
    by_doc_id = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    classes = stored(signed.filter("digest is not null").groupBy("digest")
                     .agg(F.min(ROW).alias("id"), F.count("*").alias("copies"), F.min(by_doc_id).alias("first"),
                          F.max("bytes").alias("bytes"), F.min("signature").alias("signature")), "classes")

    keys = classes.select("id", "signature").mapInArrow(_index_keys, "key long, id long")
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "shared-keys")
    holders = shared.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    several = stored(join_uneven(keys, shared, "key", "members", holders), "index-keys")
    met = _in_blocks(several.join(classes.select("id", "signature"), "id"), "key", "members", KEY_BLOCK)
    near = connected_components(met.select("key", "_a", "_b", "id", "signature")
                                .mapInArrow(_link_signatures, "a long, b long"))

    families = stored(_with_smallest(near).join(classes.select("id", "bytes"), "id"), "families")
    linked = _with_smallest(connected_components(_text_links(whole, families, shingle_words)))

    groups = stored(classes.join(linked, "id", "left").filter("copies > 1 or family is not null")
                    .select("digest", "first", F.coalesce("family", "id").alias("family")), "groups")
    leaders = stored(groups.groupBy("family").agg(F.min("first").alias("leader")), "leaders")
    found = stored(groups.join(broadcast_if_small(leaders), "family")
                   .select("digest", F.col("leader.doc_id").alias("component_id"), F.col(f"leader.{ROW}").alias("keeper")),
                   "components")
    return signed.select(ROW, "doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        ROW, "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col(ROW) == F.col("keeper"), F.lit(True)).alias("kept"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are compared by their shingles of ``shingle_words`` words; fewer words link more documents.
    ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks one row of each group, which carries it. Documents without words are
    linked with nothing and kept. Every row is a document of its own, also when
    it repeats a doc_id or has none; a group without any doc_id has a NULL
    ``component_id``. Other columns are not looked at.
    """
    return _grouped(_numbered(docs.select("doc_id", "text")), shingle_words).drop(ROW)


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that stay when one of each group of near duplicates is kept, all columns unchanged."""
    numbered = _numbered(docs)
    dropped = stored(_grouped(numbered, shingle_words).filter(~F.col("kept")).select(ROW), "dropped")
    return numbered.join(broadcast_if_small(dropped), ROW, "left_anti").drop(ROW)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
