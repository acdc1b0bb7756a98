"""Document probabilities from a subword lattice model.

A text is a sequence of words and an end. A word's probability is the sum over
all ways to cut it into known units: the pieces of an existing subword
vocabulary, or the whole word if the training documents hold it. So any text,
also one with unseen words, has a probability. The scores of whole words come
from their counts; those of pieces start from the vocabulary's own order and
are fitted to all distinct training words, since they mostly spell rare ones.
A plain word-count model stands beside it for comparison.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.lattice import PieceLattice, read_pieces
from orderlens.llm.tables import id_remainder, read_table, stored
from orderlens.llm.tokens import default_tokenizer

END = b""                  # the end of a text, which no word can equal
FIT_PASSES = 3             # times the piece scores are refitted to all word counts
DISCOUNT = 0.5             # taken off each training word's count, for words cut into pieces
PIECE_PRIOR = 0.05         # uses that every piece is credited with
COUNTED_WORDS = 400_000    # distinct words a task holds before it passes their counts on
FREQUENT_WORDS = 200_000   # words whose scores every task holds; the others are joined
FREQUENT_BYTES = 64        # longest such word


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``train`` and ``total``: uses in training texts and in all, the end of a text included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {False: Counter(), True: Counter()}

        def batch_of() -> pa.RecordBatch:
            rows = [(word, 0 if held_out else n, n) for held_out, part in counts.items() for word, n in part.items()]
            words, train, total = zip(*rows, strict=True)
            counts[False].clear()
            counts[True].clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "train": pa.array(train, pa.int64()),
                                               "total": pa.array(total, pa.int64())})

        for batch in batches:
            for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist(), strict=True):
                counts[held_out].update((text or b"").lower().split())
                counts[held_out][END] += 1
                if len(counts[False]) + len(counts[True]) > COUNTED_WORDS:
                    yield batch_of()
        if counts[False] or counts[True]:
            yield batch_of()

    return (docs.select("text", "held_out").mapInArrow(count, "word binary, train long, total long")
            .groupBy("word").agg(F.sum("train").alias("train"), F.sum("total").alias("total")))


def fit_pieces(words: DataFrame, lattice: PieceLattice) -> np.ndarray:
    """Log probabilities of the pieces, fitted to all distinct training words by expectation maximisation."""
    scores = -np.log(np.arange(lattice.size) + 100.0)
    scores -= np.log(np.exp(scores).sum())
    trained = words.filter((F.col("train") > 0) & (F.length("word") > 0)).select("word")
    for _ in range(FIT_PASSES):
        def expect(batches: Iterator[pa.RecordBatch], current: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(lattice.size)
            for batch in batches:
                counts += lattice.expected_counts(batch["word"].to_pylist(), np.ones(batch.num_rows), current)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"piece": used, "uses": counts[used]})

        counts = np.full(lattice.size, PIECE_PRIOR)
        # At most one row per piece of the vocabulary.
        fitted = trained.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        counts[fitted["piece"].to_numpy()] += fitted["uses"].to_numpy()
        scores = np.log(counts / counts.sum())
    return scores


def score_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Score every whole text; ``docs`` has ``doc_id``, ``text`` and a boolean ``held_out``.

    Training uses the rows where ``held_out`` is false. A NULL text is empty and
    consists of its end alone; rows that repeat a doc_id are scored each on
    their own. Scores are log10 probabilities.
    """
    spark = docs.sparkSession
    lattice = PieceLattice(read_pieces(tokenizer_path or default_tokenizer()))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    words = stored(count_words(docs), "word-counts")
    n, distinct, ends = words.agg(F.coalesce(F.sum("train"), F.lit(0)), F.count_if(F.col("train") > 0),
                                  F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("train"))), F.lit(0))).first()
    scores = fit_pieces(words, lattice)
    ending = (ends + 0.5) / (n + 1)
    whole_words = max(n - ends, 1)
    cut = DISCOUNT * max(distinct - 1, 0) / whole_words if n > ends else 1.0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = lattice.log_probabilities(batch["word"].to_pylist(), scores) + math.log(cut)
            whole = np.maximum(batch["train"].to_numpy() - DISCOUNT, 1e-300) / whole_words
            found = np.logaddexp(np.log(whole), spelled) / math.log(10) + math.log10(1 - ending)
            is_end = np.array([not word for word in batch["word"].to_pylist()], dtype=bool)
            base = np.log10((batch["train"].to_numpy() + 0.5) / (n + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_pydict({
                "word": batch["word"], "total": batch["total"], "known": pa.array((batch["train"].to_numpy() > 0).astype(np.int64)),
                "base": base, "score": np.where(is_end, math.log10(ending), found)})

    rated = stored(words.mapInArrow(rate, "word binary, total long, known long, base double, score double"), "word-scores")
    frequent = (rated.filter(F.length("word") <= FREQUENT_BYTES).orderBy(F.desc("total"), "word").limit(FREQUENT_WORDS)
                .select("word", "known", "base", "score").toArrow())
    held = spark.sparkContext.broadcast((frequent["word"].to_pylist(), np.column_stack(
        [frequent[c].to_numpy() for c in ("known", "base", "score")])))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {word: i for i, word in enumerate(held.value[0])}
        table = np.vstack([held.value[1], np.zeros(3)])
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sums, tokens, rare = np.zeros((batch.num_rows, 3)), [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                found = (text or b"").lower().split()
                found.append(END)
                at = [place.get(word, -1) for word in found]
                sums[i] = table[at].sum(axis=0)
                tokens.append(len(found))
                rare.append([word for word, k in zip(found, at, strict=True) if k < 0] if -1 in at else [])
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + batch.num_rows), "doc_id": batch["doc_id"], "held_out": batch["held_out"],
                "n_tokens": pa.array(tokens, pa.int64()), "known": sums[:, 0].astype(np.int64), "base": sums[:, 1],
                "score": sums[:, 2], "rare": pa.array(rare, pa.list_(pa.binary()))})
            row += batch.num_rows

    begun = stored(docs.mapInArrow(add_up, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, "
                                           "score double, rare array<binary>"), "text-scores")
    joined = (begun.select("row", F.explode("rare").alias("word")).join(rated.select("word", "known", "base", "score"), "word")
              .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("boolean").alias("held_out"),
                      F.lit(None).cast("long").alias("n_tokens"), "known", "base", "score"))
    return (begun.drop("rare").unionByName(joined).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                 F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs.withColumn("held_out", F.coalesce(id_remainder(F.col("doc_id"), 5) == 1, F.lit(False))))
