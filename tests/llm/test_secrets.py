"""Trigram queries, the index and the found spans against searches of every text with every rule.

All keys, passwords and tokens here are made up for the test.
"""

import hashlib
import os
import random
import re

import pytest

from orderlens.llm import batches
from orderlens.llm.secrets import RULES, document_secrets, find_secrets
from orderlens.llm.trigrams import build_index, search_index, trigram_query
from tests.llm.conftest import ODD_ROWS, prose

HEX = "0123456789abcdef" * 3
MADE_UP = [f'token = "{HEX[:40]}"', "PassWord: 'abcdefghijkl'", "passwd=short", "api_key:ABCDEFGHIJKLMNOP", "APIKEY = zzzzzzzzzzzzzz",
           "token=token: abcdefghijklmnop", "AKIA" + "Q7" * 8, "AKIASHORT", HEX[:16], HEX[:15], "ſecret = abcdefghijklmnop",
           "toKen = abcdefghijklmnop", "ghp_" + "aB3" * 12, "xoxb-" + "12ab-" * 4, "AIza" + "x" * 35, "-----BEGIN RSA PRIVATE KEY-----",
           "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + "." + "c" * 12, "secret", "sec ret: abcdefghijkl", "secret_=abcdefghijkl"]


def names(query):
    return [sorted(sorted(t.to_bytes(3, "big").decode() for t in alternative) for alternative in clause) for clause in query]


def test_queries_of_patterns():
    assert names(trigram_query("AKIA[A-Z0-9]+")) == [[["aki", "kia"]]]
    assert names(trigram_query("ab(cd|ef)?gh.*xyz")) == [[["abc", "bcd", "cdg", "dgh"], ["abe", "bef", "efg", "fgh"], ["abg", "bgh"]], [["xyz"]]]
    assert names(trigram_query("(abc)+d")) == [[["abc"]]]
    assert names(trigram_query("(?:abc|x*)d")) == names(trigram_query("[0-9a-f]{16,}")) == names(trigram_query("a?b.c")) == []


def texts():
    rng = random.Random(11)
    return [" ".join(rng.sample([*MADE_UP, "déjà", "中文", "\n", "key", "tok"], rng.randint(0, 6)) + [prose(i, 5)]) for i in range(400)]


def test_candidates_hold_every_match(documents, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    rules = [r for r in RULES if trigram_query(r.pattern, r.flags)]
    assert {r.kind for r in RULES} - {r.kind for r in rules} == {"hex"}
    rows = list(enumerate(texts()))
    got = search_index(build_index(documents(rows)), [trigram_query(r.pattern, r.flags) for r in rules]).collect()
    found = {r.doc_id: r.found for r in got}
    for bit, rule in enumerate(rules):
        matches = {i for i, text in rows if re.search(rule.pattern, text, rule.flags)}
        candidates = {i for i, bits in found.items() if bits >> bit & 1}
        assert matches and matches <= candidates and len(candidates) < len(rows) / 1.5


@pytest.mark.parametrize("slice_bytes", [500, 1 << 24])
def test_equals_searching_everything(documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    rows = list(enumerate(texts(), 100)) + ODD_ROWS + [(None, MADE_UP[0]), (100, MADE_UP[1]), (99, prose(1, 90_000) + MADE_UP[3])]
    expected = []
    for doc_id, text in rows:
        spans = [(m.start(), order, m.end(), rule.kind) for order, rule in enumerate(RULES)
                 for m in re.finditer(rule.pattern, text or "", rule.flags) if len(m[rule.group]) >= rule.least]
        expected.append((doc_id, [(start, end, kind) for start, _, end, kind in sorted(spans)]))
    got = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(documents(rows)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert find_secrets(documents([])).count() == 0


def test_digests_of_the_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    got = document_secrets(spark, data_dir).collect()
    assert {r.doc_id for r in got} == texts.keys() and len(got) == len(texts) and any(r.n_assign for r in got)
    for row in got:
        spans = [(m.start(), order, f"{rule.kind}:{m.start()}:{m.end()}") for order, rule in enumerate(RULES[:3])
                 for m in re.finditer(rule.pattern, texts[row.doc_id], rule.flags) if len(m[rule.group]) >= rule.least]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(o == i for _, o, _ in spans) for i in range(3)]
        joined = ",".join(text for _, _, text in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and joined == row.spans
