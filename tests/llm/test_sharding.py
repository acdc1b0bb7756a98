"""Shards: equal bytes, whole groups, gapless slots."""

import itertools
from collections import defaultdict

import pytest

from orderlens.llm import sharding
from orderlens.llm.sharding import shard_documents
from tests.llm.conftest import ODD_ROWS, prose


def shards_of(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in found.values())
    return found


@pytest.mark.parametrize(("bundle", "merged", "spread"), [(25_000, 1_000, 60), (40, 3, 100)])  # small bundles balance less finely
def test_balance_and_groups(documents, monkeypatch, bundle, merged, spread):
    monkeypatch.setattr(sharding, "BUNDLE_GROUPS", bundle)
    monkeypatch.setattr(sharding, "MERGED_BUNDLES", merged)
    rows = [(i, prose(i % 300, 10 + i % 50)) for i in range(900)]
    got = shard_documents(documents(rows)).collect()
    sums = [sum(r["size"] for r in part) for part in shards_of(got).values()]
    assert len(got) == 900 and len(sums) == 16 and max(sums) - min(sums) < spread
    places, texts = defaultdict(set), dict(rows)
    for r in got:
        places[texts[r.doc_id]].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_two_shards_are_as_even_as_the_best_split(documents):
    texts = ["x" * n for n in (3, 5, 8, 13, 21, 34, 55, 60)] + ["y" * n for n in (4, 9, 30)]
    got = shard_documents(documents(list(enumerate(texts))), shards=2).collect()
    sums = [sum(r["size"] for r in part) for part in shards_of(got).values()]
    sizes = [len(t) + 1 for t in texts]
    best = min(abs(sum(sizes) - 2 * sum(chosen)) for n in range(len(sizes)) for chosen in itertools.combinations(sizes, n))
    assert sum(sums) == sum(sizes) and abs(sums[0] - sums[1]) <= best + 4


def test_a_group_above_one_share_is_cut(documents):
    rows = [(i, "same text here") for i in range(400)] + [(1_000 + i, prose(i, 8)) for i in range(300)]
    sums = [sum(r["size"] for r in part) for part in shards_of(shard_documents(documents(rows)).collect()).values()]
    assert max(sums) < 1.3 * sum(sums) / 16


def test_odd_rows_and_empty_table(documents):
    got = shard_documents(documents(ODD_ROWS)).collect()
    shards_of(got)
    assert len(got) == len(ODD_ROWS) and {r["size"] for r in got if r.doc_id in (1, 2)} == {1}
    assert shard_documents(documents([])).count() == 0
