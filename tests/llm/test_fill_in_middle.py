"""Rearranged texts against a plain Python version, and back to the original."""

import hashlib
import random
import re

import pytest

from orderlens.llm import batches
from orderlens.llm.fill_in_middle import fill_in_middle, restored_text
from tests.llm.conftest import ODD_ROWS, prose

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """One text, cut and written token by token."""
    text = text or ""
    units = TOKEN.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, text, "plain", n, None, None
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return doc_id, f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, len(prefix), len(middle)
    return doc_id, f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, len(prefix), len(middle)


@pytest.mark.parametrize("slice_bytes", [1, 1 << 24])
def test_equals_token_by_token(documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    rng = random.Random(13)
    # Made-up mixes of white space (also such that does not count), marks, broken marks and wide characters.
    signs = ["a", "é", "中", "😀", " ", "\n", "\x0b", " ", " ", "<", "P>", "<S", ">", "\x00", "\\1"]
    rows = [(i, "".join(rng.choice(signs) for _ in range(rng.randint(0, 30)))) for i in range(300)]
    rows += [(i + 1_000, text) for i, text in ODD_ROWS if i is not None] + ODD_ROWS
    rows += [(2_000 + i, f"some {mark} text") for i, mark in enumerate(["<P>", "<S>", "<M>", "<X>"] * 5)]
    made = fill_in_middle(documents(rows))
    got = made.select("*", restored_text(made["text"], made["form"]).alias("restored")).collect()
    key = repr
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((expected(*r) for r in rows), key=key)
    assert sorted(((r.doc_id, r.restored) for r in got), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_and_empty_table(documents):
    got = fill_in_middle(documents([(i, prose(i, 12)) for i in range(2_000)])).groupBy("form").count().collect()
    counts = {r["form"]: r["count"] for r in got}
    assert abs(counts["plain"] - 1_000) < 120 and abs(counts["spm"] - 800) < 120 and abs(counts["psm"] - 200) < 60
    assert fill_in_middle(documents([])).count() == 0
