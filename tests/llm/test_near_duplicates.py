"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import near_duplicates as nd
from orderlens.llm import tables
from orderlens.llm.components import connected_components
from tests.llm.conftest import ODD_ROWS, prose


def brute_force(rows, size):
    """Component of each document from all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = ({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else
                        {tuple(words)} if words else set())
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}


def edited(text, changes, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize(("block", "length", "size"), [(2_048, 1 << 25, 4), (12, 1 << 25, 4), (2_048, 3_000, 5)])
def test_groups_equal_all_pairs(documents, monkeypatch, block, length, size):
    monkeypatch.setattr(nd, "FAMILY_BLOCK", block)
    monkeypatch.setattr(nd, "FAMILY_BYTES", length)
    monkeypatch.setattr(nd, "KEY_BLOCK", block)
    rows = [(i, prose(i, 60)) for i in range(30)]
    rows += [(100 + i, edited(rows[i % 3][1], i % 6, i)) for i in range(60)] + [(500, rows[4][1].upper()), (501, "a b"), (502, "A  b")]
    rows += [(600, None), (601, " ")]
    got = nd.near_duplicate_groups(documents(rows), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_scattered_edits_leave_a_document_of_its_own(documents):
    text = prose(1, 200)
    words = text.split()
    words[20::40] = [f"edit{i}" for i in range(5)]  # likeness 0.82 by four words, 0.77 by five
    docs = documents([(1, text), (2, " ".join(words))])
    assert nd.without_near_duplicates(docs).count() == 2
    assert nd.without_near_duplicates(docs, shingle_words=4).count() == 1


def test_odd_rows_and_empty_table(documents):
    got = nd.near_duplicate_groups(documents(ODD_ROWS)).collect()
    assert len(got) == len(ODD_ROWS)
    by_id = {r.doc_id: r for r in got}
    assert by_id[5].component_id == 4 and not by_id[5].kept
    assert by_id[None].component_id is None and by_id[None].kept
    assert all(by_id[i].n_shingles == 0 and by_id[i].kept for i in (1, 2, 3))
    kept = nd.without_near_duplicates(documents(ODD_ROWS))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [-9, 1, 2, 3, 4, 6, 7, 8]
    assert nd.near_duplicate_groups(documents([])).collect() == []


def test_rows_that_share_or_lack_a_doc_id(documents):
    a, b, c = (prose(i, 50) for i in range(3))
    docs = documents([(1, a), (8, a), (8, b), (None, c), (None, c), (None, b)])
    assert sorted(r.text for r in nd.without_near_duplicates(docs).collect()) == sorted([a, b, c])
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicate_groups(docs).collect()), key=str)
    assert got == [(1, 1, True), (8, 1, False), (8, 8, True), (None, 8, False), (None, None, False), (None, None, True)]


def test_rows_of_busy_keys_join_once(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tables, "BUSY_SHARE", 4)
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(i, i) for i in range(2, 40)], "k long, v long")
    facts = rows.groupBy("k").agg(F.count("*").alias("n")).filter("k <> 5")
    got = tables.join_uneven(rows, facts, "k", "n", rows.count())
    assert sorted((r.k, r.v, r.n) for r in got.collect()) == sorted(
        [(1, i, 50) for i in range(50)] + [(i, i, 1) for i in range(2, 40) if i != 5])


def test_components_around_a_busy_node(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tables, "BUSY_SHARE", 4)
    links = spark.createDataFrame([(50, i) for i in range(10, 90)] + [(3, 89), (200, 201)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 3 for i in range(10, 90)} | {201: 200}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {91: 90}
