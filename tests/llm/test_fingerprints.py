"""Fingerprint likeness against exact Jaccard similarity."""

import hashlib

from pyspark.sql import functions as F

from orderlens.llm.fingerprints import document_fingerprints, following_ids, likeness, packed, with_sketch
from tests.llm.conftest import ODD_ROWS, prose


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_is_unbiased(spark):
    pairs = []
    for i in range(300):
        a = prose(i, 30 + i)
        pairs.append((a, a[:len(a) * (i % 10) // 10] + prose(1_000 + i, 20)))
    frame = spark.createDataFrame(pairs, "a string, b string")
    frame = with_sketch(with_sketch(frame, F.col("a"), "x"), F.col("b"), "y")
    errors = [r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b))
              for r in frame.select("a", "b", likeness(F.col("x"), F.col("y")).alias("near")).collect()]
    assert abs(sum(errors) / len(errors)) < 0.01 and sum(e * e for e in errors) / len(errors) < 0.05 ** 2


def test_odd_texts(documents):
    got = with_sketch(documents(ODD_ROWS), F.col("text"), "sketch").select("doc_id", packed(F.col("sketch")).alias("p")).collect()
    prints = {r.doc_id: r.p for r in got}
    assert prints[1] == prints[2] == prints[3] == "" and prints[4] == prints[5] != prints[6]
    assert {len(p) for p in prints.values()} == {0, 256}


def test_following_ids_wrap_around(documents):
    rows = [(i * i - 50, "x") for i in range(60)] + [(None, "x"), (-50, "x")]
    ids = sorted({i for i, _ in rows if i is not None})
    assert {r.doc_id: r.next_id for r in following_ids(documents(rows)).collect()} == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_every_row_has_one_fingerprint(spark, documents, tmp_path):
    a, b, c = (prose(i, 40) for i in range(3))
    documents([(1, a), (2, b), (2, b), (2, b), (None, c), (None, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_fingerprints(spark, str(tmp_path)).collect()

    def edited(text, following):
        cut = len(text) // 4
        return hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()

    expected = [(1, edited(a, b)), *[(2, edited(b, a))] * 3, (None, edited(c, "")), (None, edited("", ""))]
    assert sorted(((r.doc_id, r.edited_sha256) for r in got), key=str) == sorted(expected, key=str)
    assert all((r.near_next is None) == (r.doc_id is None) for r in got)
