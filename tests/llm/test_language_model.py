"""Lattice probabilities against enumeration, and the fitted model on held-out text."""

import json
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import lattice
from orderlens.llm.language_model import score_documents
from orderlens.llm.lattice import PieceLattice, read_pieces
from tests.llm.conftest import ODD_ROWS, prose

PIECES = [(b"a", False), (b"a", True), (b"b", False), (b"b", True), (b"ab", False), (b"ab", True), (b"bab", True)]
SCORES = np.log([0.2, 0.1, 0.2, 0.1, 0.15, 0.15, 0.1])


def segmentations(word):
    """Every way to cut the word into pieces, as lists of piece numbers."""
    found = [[PIECES.index((word, True))]] if (word, True) in PIECES else []
    for i in range(1, len(word)):
        if (word[:i], False) in PIECES:
            found += [[PIECES.index((word[:i], False)), *rest] for rest in segmentations(word[i:])]
    return found


def test_lattice_equals_enumeration():
    model, words = PieceLattice(PIECES), [b"a", b"abab", b"", b"babab", b"bb"]
    chances = [sum(math.exp(sum(SCORES[s])) for s in map(np.array, segmentations(w))) for w in words if w]
    got = model.log_probabilities(words, SCORES)
    assert np.exp(np.delete(got, 2)) == pytest.approx(chances)
    expected = np.zeros(len(PIECES))
    for word, chance in zip([w for w in words if w], chances, strict=True):
        for cut in segmentations(word):
            np.add.at(expected, cut, 2 * math.exp(SCORES[cut].sum()) / chance)
    assert model.expected_counts(words, np.full(5, 2.0), SCORES) == pytest.approx(expected)


@pytest.mark.parametrize("part", [1, 2, 5, 7])
def test_long_words_in_parts_equal_whole_ones(monkeypatch, part):
    model, rng = PieceLattice(PIECES), random.Random(part)
    words = [bytes(rng.choices(b"ab", k=k)) for k in (1, 2, 3, 6, 7, 8, 30, 61)] * 2
    chances, counts = model.log_probabilities(words, SCORES), model.expected_counts(words, np.arange(16.0), SCORES)
    monkeypatch.setattr(lattice, "LONG_WORD", part)
    assert model.log_probabilities(words, SCORES) == pytest.approx(chances)
    assert model.expected_counts(words, np.arange(16.0), SCORES) == pytest.approx(counts)


def test_memory_of_a_very_long_word():
    model, word = PieceLattice(PIECES), b"ab" * 20_000
    tracemalloc.start()
    assert model.expected_counts([word], np.ones(1), SCORES).sum() > 20_000
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_long_pieces_count(tmp_path):
    (tmp_path / "vocabulary.json").write_text(json.dumps({"model": {"vocab": {"a": 0, "a</w>": 1, "international</w>": 2, "a" * 20: 3}}}))
    pieces = read_pieces(str(tmp_path / "vocabulary.json"))
    assert pieces[:4] == [(b"a", False), (b"a", True), (b"international", True), (b"a" * 20, False)]
    got = PieceLattice(pieces[:4]).log_probabilities([b"international", b"a" * 21], np.log([0.5, 0.2, 0.2, 0.1]))
    assert np.exp(got) == pytest.approx([0.2, 0.5 ** 20 * 0.2 + 0.1 * 0.2])


def test_scores_and_base(documents):
    rows = [(i, prose(i % 40, 30)) for i in range(200)] + ODD_ROWS
    docs = documents(rows).withColumn("held_out", F.pmod("doc_id", F.lit(5)) == 1)
    got = score_documents(docs).collect()
    tokens = [w for i, text in rows if i is None or i % 5 != 1 for w in [*(text or "").encode().lower().split(), b""]]
    counts = {w: tokens.count(w) for w in set(tokens)}
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {len(tokens)}
    row = next(r for r in got if r.doc_id == 31)
    words = [*prose(31, 30).encode().split(), b""]
    base = sum(math.log10((counts.get(w, 0) + 0.5) / (len(tokens) + 0.5 * (len(counts) + 1))) for w in words)
    assert (row.n_tokens, row.n_known) == (31, sum(w in counts for w in words)) and row.base_score == pytest.approx(base)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert score_documents(docs.limit(0)).count() == 0
