"""Source targets by hand, and samples that reach them."""

import pytest
from pyspark.sql import functions as F

from orderlens.llm import mixing
from orderlens.llm.mixing import document_sizes, mix_sources, sampling_plan, source_targets
from tests.llm.conftest import ODD_ROWS, prose


def test_targets_share_out_the_excess(spark):
    sized = spark.createDataFrame([("a", 60), ("a", 30), ("b", 5), ("c", 4), (None, 1), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sized).collect()}
    # Weights a=1, b=2, c=3, d=1, NULL=2; b, c, d and NULL stop at three times their size, the rest of 100 goes to a.
    assert got == pytest.approx({"a": 70, "b": 15, "c": 12, "d": 0, None: 3})


def test_taken_words_come_near_the_target(documents):
    rows = [(i, prose(i, 5 + i % 40), ["big", "small", None][0 if i % 5 < 3 else i % 5 - 2]) for i in range(900)]
    docs = documents(rows)
    plan = {r.source: r for r in sampling_plan(document_sizes(docs)).collect()}
    mixed = mix_sources(docs).collect()
    for source, row in plan.items():
        taken = sum(len(r.text.split()) for r in mixed if r.source == source)
        assert abs(taken - row.target) <= 1
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(documents(rows[::-1])).collect()))
    assert max(sum(r.doc_id == i for r in mixed) for i in range(0, 900, 50)) <= 3


def test_odd_rows_and_empty_table(documents):
    rows = [(*row, ["x", None][i % 2]) for i, row in enumerate(ODD_ROWS)]
    assert mix_sources(documents(rows)).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert mix_sources(documents(rows)).count() > 0
    assert mix_sources(documents([])).count() == 0
    assert mix_sources(documents([(1, None), (2, "")])).count() == 0


def taken_by_hand(target, rows, chance):
    """How often each document of one source is taken: whole copies, then by rank, then the one that fits best."""
    words = sum(size for _, size in rows)
    whole, rest = int(target // words), target % words
    low, high = 0.0, 1.0
    for _ in range(200):  # the shares, at most 1 each, that add up to the rest
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(1, rate * size) * size for _, size in rows) < rest else (low, rate)

    def rank(row):
        share, u = min(1.0, high * row[1]), chance[row[0]]
        return u / (1 - u) * (1 - share) / share if share < 1 - 1e-9 else 0.0

    taken, left = {i: whole for i, _ in rows}, rest
    for i, size in sorted(rows, key=rank):
        if size > left:
            break
        taken[i], left = whole + 1, left - size
    spare = [(abs(size - left), i) for i, size in rows if taken[i] == whole and size < 2 * left]
    return taken, min(spare) if spare else (left, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_a_ranking_by_hand(spark, documents, monkeypatch, seed):
    monkeypatch.setattr(mixing, "SEED", seed)
    # One source with a single very long document, one with lengths of all kinds.
    rows = [(0, prose(0, 2_000), "a")] + [(i, prose(i, 100 + i), "a") for i in range(1, 60)]
    rows += [(i, prose(i, 1 + i % 97), "b") for i in range(100, 700)]
    chance = {r.id: (r.h + 0.5) / (1 << 52) for r in spark.range(700).select(
        "id", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)).alias("h")).collect()}
    plan = {r.source: r.target for r in sampling_plan(document_sizes(documents(rows))).collect()}
    copies = {r.doc_id: r["count"] for r in mix_sources(documents(rows)).groupBy("doc_id").count().collect()}
    for source, target in plan.items():
        own = [(i, len(text.split())) for i, text, s in rows if s == source]
        expected, (off, filler) = taken_by_hand(target, own, chance)
        different = [i for i, _ in own if copies.get(i, 0) != expected[i]]
        # Only the filling document is added; of several that fit equally well, either will do.
        assert len(different) == (filler is not None)
        assert abs(sum(copies.get(i, 0) * size for i, size in own) - target) == pytest.approx(off, abs=1e-6) and off <= 60


def test_longer_documents_are_likelier(documents):
    rows = [(i, prose(i, 10 if i % 2 else 40), "a") for i in range(3_000)] + [(9_000 + i, prose(i, 50), "b") for i in range(1_000)]
    extra = mix_sources(documents(rows)).groupBy("doc_id").count().join(documents(rows), "doc_id").filter("source = 'a'")
    long, short = (extra.filter(f"doc_id % 2 = {odd}").count() / 1_500 for odd in (0, 1))
    assert 3 < long / short < 5.2
