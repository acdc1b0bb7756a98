"""Digests, proofs and tampering against trees built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm.manifest import manifest, verify_copies

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout):
    """The root over ``nodes`` and, per node, its siblings level by level as (left, right)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for slot in range(len(run)):
                for i in members[start + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            above.append(sha(*run))
            joined.append(sum(members[start:start + fanout], []))
        nodes, members = above, joined
    return nodes[0], paths


def expected(rows, received, fanout):
    languages = defaultdict(list)
    for row, copy in zip(rows, received):
        languages[(row[2] is not None, (row[2] or "").encode())].append((row[0] is not None, row[0] or 0, leaf(row), row[0], leaf(copy)))
    trees = [sorted(languages[key], key=lambda r: r[:3]) for key in sorted(languages)]
    built = [(leaves, *tree([r[2] for r in leaves], fanout)) for leaves in trees]
    root, upper = tree([subroot for _, subroot, _ in built], fanout)
    found = []
    for (leaves, subroot, paths), above in zip(built, upper):
        for (_, _, own, doc_id, copy), path in zip(leaves, paths):
            node = copy
            for left, right in path + above:
                node = sha(left, node, right)
            found.append((doc_id, own, subroot, root, sha(*(a + b for a, b in path + above)), node, node == root))
    return found


def pairs(spark, rows, received):
    both = spark.createDataFrame([(*row, copy) for row, copy in zip(rows, received)],
                                 f"{SCHEMA}, copy struct<{SCHEMA.replace(' long', ': long').replace(' string', ': string')}>")
    return both.repartition(5).withColumns({"tree": F.lit(1), "position": F.lit("x"), "node": F.lit(2), "path": F.lit(3)})


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_plain_trees(spark, fanout):
    rows = [(i, "web", ("de", "en", "é", None)[min(i % 7, 3)], i, f"text {i} ü") for i in range(150)]
    rows += [(-1, None, "one", None, None), (-2, "a", "two", 3, ""), (-3, "a", "two", 3, ""), (5, "web", "é", 1, "again"),
             (7, "web", "de", 7, "text 7 ü"), (None, None, None, None, None), (200, "long", "en", 1, "word " * 50_000)]
    changed = [row[:3] + (row[3] + 1 if i % 5 == 0 and row[3] is not None else row[3],) + row[4:] for i, row in enumerate(rows)]
    got = verify_copies(pairs(spark, rows, changed), "copy", fanout).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows, changed, fanout), key=repr)
    assert 20 < sum(not r.verified for r in got) < 40


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_small_tables(spark, count):
    rows = [(i, "web", "en", 1, "x") for i in range(count)]
    got = verify_copies(pairs(spark, rows, rows), "copy").collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, rows, 2) if rows else [])
    assert manifest(spark.createDataFrame(rows, SCHEMA)).count() == count
