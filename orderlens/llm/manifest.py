"""A Merkle manifest of a document table, with a proof for every document.

Each document is a leaf, the digest of its fields. The leaves of a language
form a tree in the order of their identifiers, and the languages' roots form
one more tree, whose root stands for the whole table. A changed, missing or
added document changes it, and a document's proof (the digests beside its path)
shows in a few steps whether it belongs to a table with a known root.

Trees are built level by level as joins: every node computes the positions of
its siblings, looks them up in its own level, and the first of each run emits
the parent. Proofs then grow from the root down, each node adding its siblings
to its parent's proof. Work and storage are spread by position, so one very
large language is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import stored

FANOUT = 2
TASK_NODES = 250_000        # nodes of one level that a task writes
BROADCAST_BYTES = 32 << 20  # largest set of proofs copied to every executor
STEP_BYTES = 80             # one level of a proof in memory
PATH = "array<struct<left: binary, right: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts written one after another."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def document_leaf(row: str = "") -> Column:
    """The digest of a document's fields; ``row`` names the struct that holds them, if any.

    A field counts as its UTF-8 byte count, a colon and its value, or ``-`` if it is NULL.
    """
    def field(name: str) -> Column:
        value = F.col(f"{row}.{name}" if row else name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(*(field(name).cast("binary") for name in ("doc_id", "source", "lang", "n_chars", "text")))


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``position`` in their ``tree``, from 0 in ascending ``order`` (NULL first), and its ``size``.

    Rows are sorted in ranges. Each range counts its rows per tree, and these
    counts give the first position of the next, so no tree is sorted in one task.
    """
    ranged = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_place", F.monotonically_increasing_id()).withColumn("_range", F.spark_partition_id()),
                    "manifest-leaves")
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ranged.groupBy("tree", "_range").agg(F.count("*").alias("rows"), F.min("_place").alias("first"))
              .select("tree", "_range", F.sum("rows").over(of_tree).alias("size"),
                      (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("_shift")))
    return (ranged.join(firsts, ["tree", "_range"]).withColumn("position", F.col("_place") + F.col("_shift"))
            .drop("_range", "_place", "_shift"))


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """The nodes of one level with the digests of their siblings to the ``left`` and to the ``right``.

    A run is ``fanout`` consecutive nodes. The positions of a node's siblings
    follow from its own: of two nodes by flipping the last bit, else by shifting
    its slot in the run.
    """
    slot = F.pmod(F.col("position"), F.lit(fanout))
    found, siblings = nodes, []
    for shift in range(1, fanout):
        other = F.pmod(slot + shift, F.lit(fanout))
        at = F.col("position").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("position") - slot + other
        shifted = nodes.select("tree", F.col("position").alias("_at"), F.col("node").alias(f"_node{shift}"))
        found = found.withColumn("_at", at).join(shifted, ["tree", "_at"], "left").drop("_at")
        siblings.append(F.struct(other.alias("slot"), F.coalesce(f"_node{shift}", F.lit(b"")).alias("node")))

    def joined(chosen: Column) -> Column:
        return F.aggregate(F.array_sort(chosen), F.lit(b""), lambda all_, sibling: F.concat(all_, sibling["node"]))

    beside = F.array(*siblings)
    return found.select(*nodes.columns, joined(F.filter(beside, lambda s: s["slot"] < slot)).alias("left"),
                        joined(F.filter(beside, lambda s: s["slot"] > slot)).alias("right"))


def parents(level: DataFrame, fanout: int) -> DataFrame:
    """The level above: the first node of each run emits the digest of the run. A tree's root moves up as it is."""
    run = digest(as_hex(F.col("node")), as_hex(F.col("right")))
    return (level.filter(F.pmod("position", F.lit(fanout)) == 0)
            .select("tree", F.floor(F.col("position") / fanout).cast("long").alias("position"),
                    F.ceil(F.col("size") / fanout).cast("long").alias("size"),
                    F.when(F.col("size") == 1, F.col("node")).otherwise(run).alias("node")))


class Trees:
    """The levels of all trees over ``leaves`` (``tree``, ``position``, ``size``, ``node`` and columns of their own)."""

    def __init__(self, leaves: DataFrame, fanout: int) -> None:
        self.fanout, self.levels = fanout, []
        sizes = leaves.filter("position = 0").agg(F.max("size"), F.sum("size"), F.count("*")).first()
        largest, nodes, trees = (value or 0 for value in sizes)
        level = leaves
        while largest > 1 or not self.levels:
            self.levels.append((stored(with_siblings(level, fanout).coalesce(nodes // TASK_NODES + 1), "manifest-level"), nodes))
            level = parents(self.levels[-1][0], fanout)
            largest, nodes = -(-largest // fanout), nodes // fanout + trees
        self.roots = level.select("tree", "node")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with their ``path`` to the root, continued by the path that ``above`` gives for each ``tree``.

        A path is a list of steps, each with the siblings on both sides.
        """
        paths, above_nodes = above.withColumn("_parent", F.lit(0).cast("long")), 0
        for depth, (level, nodes) in enumerate(reversed(self.levels)):
            if above_nodes * STEP_BYTES * (depth + 2) <= BROADCAST_BYTES:
                paths = F.broadcast(paths)
            step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PATH))
            rows = (level.withColumn("_parent", F.floor(F.col("position") / self.fanout).cast("long"))
                    .join(paths, ["tree", "_parent"]).withColumn("path", F.concat(step, "path")))
            leaf_level = depth == len(self.levels) - 1
            kept = [c for c in level.columns if c not in ("left", "right", "size", "position")] if leaf_level else ["tree"]
            paths, above_nodes = rows.select(*kept, *([] if leaf_level else [F.col("position").alias("_parent")]),
                                             *above.drop("tree", "path").columns, "path"), nodes
        return paths


def manifest(docs: DataFrame, fanout: int = FANOUT, received: str | None = None) -> DataFrame:
    """Every document's ``doc_id``, ``leaf``, the ``subroot`` of its language, the table's ``root`` and its ``path``.

    ``fanout`` nodes (the last of a level may be fewer) form a parent. Leaves
    ascend by doc_id (NULL first, equal ones by leaf), languages by their UTF-8
    bytes (NULL first). Rows that repeat a doc_id are leaves each. NULL and empty
    texts differ. An empty table gives an empty result; other columns are not
    looked at. ``received`` may name a struct column that holds each document as
    a copy of the table has it; its digest is returned as ``received_leaf``.
    """
    copies = [document_leaf(received).alias("received_leaf")] if received else []
    language = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select("doc_id", language.alias("tree"), document_leaf().alias("node"), *copies)
    languages = Trees(numbered(leaves, ["doc_id", "node"]), fanout)
    subroots = languages.roots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "node")
    table = Trees(numbered(subroots, ["language"]), fanout)
    root = table.roots.first()  # one row
    end = docs.sparkSession.createDataFrame([("", [])], f"tree string, path {PATH}")
    above = table.proofs(end).select(F.col("language").alias("tree"), F.col("node").alias("subroot"), "path")
    return languages.proofs(above).select("doc_id", F.col("node").alias("leaf"), *(["received_leaf"] if received else []), "subroot",
                                          F.lit(bytes(root.node) if root else None).cast("binary").alias("root"), "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.unhex(F.aggregate(path, as_hex(leaf), lambda node, step: F.sha2(
        F.concat(as_hex(step["left"]), node, as_hex(step["right"])), 256)))


def verify_copies(docs: DataFrame, received: str, fanout: int = FANOUT) -> DataFrame:
    """Which received documents belong to the table, each judged by its own digest and the table's siblings alone.

    Digests are in lower-case hex. ``proof_sha256`` is the digest of all
    siblings on the path, from the leaf up and from left to right.
    """
    proofs = manifest(docs, fanout, received)
    siblings = F.array_join(F.transform("path", lambda step: as_hex(F.concat(step["left"], step["right"]))), "")
    folded = folded_root(F.col("received_leaf"), F.col("path"))
    return proofs.select("doc_id", *(as_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
                         F.sha2(siblings, 256).alias("proof_sha256"), as_hex(folded).alias("folded_root"),
                         (folded == F.col("root")).alias("verified"))
