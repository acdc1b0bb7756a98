"""Nearest neighbours against exact search."""

import numpy as np

from orderlens.llm import neighbours as nb


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nb, "LIST_VECTORS", 200)
    monkeypatch.setattr(nb, "BLOCK_ROWS", 150)
    monkeypatch.setattr(nb, "DISTANCES", 3_000)
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((20, 40))[rng.integers(0, 20, 2_000)] + 0.5 * rng.standard_normal((2_000, 40))).astype("float32")
    x[500:900] = x[500]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got, wide, hits = {}, x.astype(float), 0
    for r in nb.nearest_neighbours(vectors).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 2_000, 20))
    for query, found in got.items():
        scores = (wide * wide[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(2_000), -scores)) if i != query][:20]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21))
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        hits += len({f[1] for f in found} & set(best))
    assert hits >= 0.95 * 20 * len(got)


def test_lists_grow_with_the_table():
    assert [nb.list_count(n) for n in (0, 999, 50_000, 1_000_000, 100_000_000)] == [1, 1, 51, 1_001, 10_001]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [1.0, 2.0, 3.0]), (8, [-1.0, 0.5]), (None, [1.0, 1.0]), (20, None), (9, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nb.nearest_neighbours(vectors).orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 8, -1.0)]
    assert nb.nearest_neighbours(vectors.filter("vec_id = 3")).collect() == []


def test_copies_of_a_query_do_not_crowd_out_its_neighbours(spark):
    rows = [(20, [1.0, 0.0])] * 90 + [(i, [1.0, i / 100]) for i in range(21, 31)] + [(i, [0.5, 0.0]) for i in range(31, 60) if i != 40]
    found = nb.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).filter("query_id = 20")
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == [
        (i + 1, v) for i, v in enumerate([*range(21, 31), *range(31, 40), 41])]
