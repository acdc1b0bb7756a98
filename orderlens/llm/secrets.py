"""Passwords, access keys and tokens in texts, found through a trigram index.

Every rule is a regular expression. A Boolean trigram query is derived from it,
the index answers which documents may match, and only these are searched with
the expression itself. Rules without mandatory trigrams are run on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.tables import broadcast_if_small, read_table, stored
from orderlens.llm.trigrams import build_index, search_index, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


GENERAL_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=12, group=2, flags=re.ASCII | re.IGNORECASE),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of code-hosting, chat and map-service tokens, signed web tokens and key files.
SERVICE_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = GENERAL_RULES + SERVICE_RULES
SPANS = "array<struct<start: long, end: long, kind: string>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Every document's ``doc_id`` and ``secrets``: kind, start and end (exclusive) in code points.

    They are the leftmost matches of each rule that do not overlap, by start and
    then in the order of the rules. A NULL text counts as empty, texts are
    searched whole, and an empty table gives an empty result. Rows that repeat a
    doc_id or have none are searched each. Other columns are not looked at.
    """
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
    indexed = [i for i, query in enumerate(queries) if query]
    everywhere = sum(1 << i for i, query in enumerate(queries) if not query)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(search_index(build_index(plain), [queries[i] for i in indexed]), "secret-candidates")
    # The index cannot name rows without a doc_id, so all rules are run on them.
    tried = F.when(F.col("doc_id").isNull(), F.lit((1 << len(indexed)) - 1)).otherwise(F.coalesce("found", F.lit(0)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
        for batch in slices(batches, "text"):
            secrets = []
            for text, tried in zip(batch["text"].to_pylist(), batch["tried"].to_pylist(), strict=True):
                spans = []
                chosen = everywhere | sum(1 << rule for bit, rule in enumerate(indexed) if tried >> bit & 1)
                for order, rule in enumerate(rules):
                    if chosen >> order & 1:
                        spans += [(m.start(), order, m.end()) for m in compiled[order].finditer(text)
                                  if m.end(rule.group) - m.start(rule.group) >= rule.least]
                secrets.append([{"start": start, "end": end, "kind": rules[order].kind} for start, order, end in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(secrets, SPAN_TYPE)], names=["doc_id", "secrets"])

    return (plain.join(broadcast_if_small(found), "doc_id", "left").select("doc_id", "text", tried.cast("long").alias("tried"))
            .mapInArrow(search, f"doc_id long, secrets {SPANS}"))


def of_kind(*kinds: str) -> Column:
    """The secrets of the given kinds."""
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each general kind every document holds, and where all of them are."""
    general = [rule.kind for rule in GENERAL_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in general),
        F.sha2(written(of_kind(*general)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
