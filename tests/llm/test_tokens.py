"""Token ids, files and sequences against whole-text encoding."""

import functools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import token_files
from orderlens.llm.differencing import divide
from orderlens.llm.packing import pack_documents
from orderlens.llm.tokens import TextEncoder, default_tokenizer
from tests.llm.conftest import ODD_ROWS, prose


@functools.cache
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def whole(text):
    ids = tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], dtype="<u4").tobytes()


def test_word_by_word_equals_whole_text():
    encoder, rng = TextEncoder(default_tokenizer()), random.Random(1)
    # Made-up mixes of letters, marks, combining accents, rare white space and special-token strings.
    marks = ["a", "Z", "É", "ß", "'s", ".", "12", "é", "İ", "Σ", " ", "\u0085", "\x1c", "\n", "中", "😀", "<|endoftext|>", "K"]
    for _ in range(1_500):
        text = "".join(rng.choice(marks) for _ in range(12))
        assert next(encoder.encode_all([text.encode()])) == whole(text), text


def test_files_round_trip(documents, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1_000)
    listed = token_files.write_token_files(documents(ODD_ROWS), str(tmp_path))
    got = sorted(token_files.read_token_files(listed, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in ODD_ROWS), key=lambda i: (i is not None, i))
    texts = dict(ODD_ROWS)
    assert all(bytes(r.ids) == whole(texts[r.doc_id]) and r.n_tokens == len(r.ids) // 4 for r in got)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    empty = token_files.write_token_files(documents([]), str(tmp_path))
    assert token_files.read_token_files(empty, str(tmp_path)).count() == 0


def test_pieces_fill_sequences_without_loss(documents):
    pieces = pack_documents(documents(ODD_ROWS)).collect()
    texts, found = dict(ODD_ROWS), {}
    for p in sorted(pieces, key=lambda p: p.start):
        found.setdefault(p.doc_id, []).append(bytes(p.ids))
        assert len(p.ids) == 4 * p.length
    assert all(b"".join(found[i]) == whole(texts[i]) for i in texts if i != 8)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2_048
    assert pack_documents(documents([])).count() == 0


def test_short_documents_leave_little_padding(documents):
    pieces = pack_documents(documents([(i, prose(i, 5 + i % 90)) for i in range(600)])).collect()
    sequences = {p.sequence_id for p in pieces}
    # Each of the three partitions may leave its last sequence part empty, and may need one more.
    assert len(sequences) <= sum(p.length for p in pieces) / 2_048 + 2 * 3 < len(pieces) / 4


@pytest.mark.parametrize("ways", [2, 16])
def test_differencing_is_tight(ways):
    sizes = np.random.default_rng(1).integers(1, 1_000, 2_000)
    sums = np.bincount(divide(sizes, ways), weights=sizes, minlength=ways)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 2
