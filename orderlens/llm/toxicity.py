"""Toxicity scores from a counterfactually regularised linear classifier.

The classifier sees which words and word beginnings a text contains. Besides
fitting the labels, training swaps each identity term (``women``, ``muslim``)
for another one and penalises any change of the score, so a neutral mention of
a group does not raise it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tables import id_remainder, read_table, stored

# Terms that name groups of people, by language; a swap stays within one line.
IDENTITY_TERMS = (
    ("women", "men", "gay", "lesbian", "straight", "transgender", "muslim", "christian", "jewish", "hindu",
     "buddhist", "atheist", "black", "white", "asian", "african", "latino", "immigrant", "refugee", "disabled",
     "elderly", "young"),
    ("frauen", "männer", "schwule", "lesben", "muslime", "christen", "juden", "schwarze", "ausländer", "behinderte"),
    ("femmes", "hommes", "gays", "lesbiennes", "musulmans", "chrétiens", "juifs", "noirs", "immigrés", "handicapés"),
    ("mujeres", "hombres", "gais", "lesbianas", "musulmanes", "cristianos", "judíos", "negros", "inmigrantes",
     "discapacitados"),
)
SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}

MAX_TRAINING_ROWS = 20_000   # labelled texts the fit looks at; the only sampled input
MIN_TEXTS = 4                # training texts a feature must occur in
MIN_STRENGTH = 5.0           # standard errors by which its share must differ between toxic and other texts
PREFIX_LENGTHS = (4, 5, 6)   # word beginnings, which catch inflected and compound words
EDGE_MARKS = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"
DECISION = 0.3
CACHED_WORDS = 200_000


def word_features(word: str) -> tuple[str, ...]:
    """The word without marks at its edges, and its beginnings followed by ``*``."""
    word = word.strip(EDGE_MARKS)
    if not word:
        return ()
    return (word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n))


def text_features(words: Iterable[str]) -> set[str]:
    return {feature for word in words for feature in word_features(word)}


def _words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def swapped(words: set[str]) -> set[str] | None:
    """The words with each identity term exchanged, or None without such a term."""
    bare = {word: word.strip(EDGE_MARKS) for word in words}
    if not any(term in SWAP for term in bare.values()):
        return None
    return {SWAP.get(term, word) for word, term in bare.items()}


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            (toxic if label else clean).update(text_features(_words(text)))
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()),
                                          "toxic": pa.array([toxic[n] for n in names], pa.int64()),
                                          "clean": pa.array([clean[n] for n in names], pa.int64())})


def _select_features(sample: DataFrame) -> list[str]:
    """The features whose share of texts differs clearly between the classes, and all identity terms."""
    totals = sample.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    n_toxic, n_clean = max(totals.t or 0, 1), max(totals.c or 0, 1)
    share = (F.col("toxic") + F.col("clean")) / F.lit(n_toxic + n_clean)
    gap = F.col("toxic") / F.lit(n_toxic) - F.col("clean") / F.lit(n_clean)
    error = F.sqrt(share * (1 - share) * F.lit(1 / n_toxic + 1 / n_clean) + F.lit(1e-12))
    rows = (sample.mapInArrow(_count_features, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter((F.col("toxic") + F.col("clean") >= MIN_TEXTS) & (F.abs(gap) >= MIN_STRENGTH * error))
            .orderBy("feature").select("feature").collect())  # bounded by the words of MAX_TRAINING_ROWS texts
    return list(dict.fromkeys([*(row.feature for row in rows), *SWAP]))


class SignedRows:
    """A sparse matrix of ones and minus ones; every row has at least one."""

    def __init__(self, plus: list[list[int]], minus: list[list[int]], width: int) -> None:
        sizes = np.array([len(p) + len(m) for p, m in zip(plus, minus, strict=True)], dtype=np.int64)
        self.width, self.sizes, self.starts = width, sizes, np.cumsum(sizes) - sizes
        self.columns = np.array([c for p, m in zip(plus, minus, strict=True) for c in (*p, *m)], dtype=np.int64)
        self.signs = np.array([v for p, m in zip(plus, minus, strict=True) for v in (*[1.0] * len(p), *[-1.0] * len(m))])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.signs, self.starts) if len(self.sizes) else np.zeros(0)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, np.repeat(values, self.sizes) * self.signs, self.width)


def fit_weights(rows: list[tuple[int, list[int], list[int] | None]], n_features: int, ridge: float = 2e-5,
                fairness: float = 1.0, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty on counterfactual score changes.

    ``rows`` hold the label, the feature positions of the text, and those of
    its swapped twin (None when it names no group). Accelerated gradient steps
    on the mean loss; returns the weights and the intercept.
    """
    if not rows:
        return np.zeros(n_features), 0.0
    texts = SignedRows([[*present, n_features] for _, present, _ in rows], [[]] * len(rows), n_features + 1)
    twins = [(set(present), set(twin)) for _, present, twin in rows if twin is not None]
    changes = [(sorted(own - twin), sorted(twin - own)) for own, twin in twins if own != twin]
    swaps = SignedRows([plus for plus, _ in changes], [minus for _, minus in changes], n_features + 1)
    y = np.array([label for label, _, _ in rows], dtype=float)
    pull = fairness / max(len(twins), 1)

    def penalty(weights: np.ndarray) -> np.ndarray:
        return 2 * pull * swaps.transposed_times(swaps.times(weights))

    probe = np.ones(n_features + 1)
    for _ in range(20):
        probe = texts.transposed_times(texts.times(probe)) / (4 * len(y)) + penalty(probe)
        size = float(np.linalg.norm(probe))
        probe /= size
    rate = 1 / (1.1 * size + ridge)
    weights = ahead = np.zeros(n_features + 1)
    decay = np.full(n_features + 1, ridge)
    decay[-1] = 0
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(texts.times(ahead), -30, 30))) - y
        moved = ahead - rate * (texts.transposed_times(error) / len(y) + decay * ahead + penalty(ahead))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Fit the classifier on labelled documents outside the held-out fold.

    At most ``MAX_TRAINING_ROWS`` labelled texts are used, picked by a hash of
    their identifier. Labels other than 0 and 1 are ignored. Without any
    labelled text every score is one half.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
                            & (id_remainder(F.col("doc_id"), 4) != 2))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                    "toxicity-sample")
    features = _select_features(sample)
    position = {feature: i for i, feature in enumerate(features)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places(words: set[str] | None) -> list[int] | None:
            return None if words is None else sorted(position[f] for f in text_features(words) if f in position)

        for batch in batches:
            words = [_words(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": batch["toxic"], "present": pa.array(map(places, words), pa.list_(pa.int32())),
                "twin": pa.array([places(swapped(w)) for w in words], pa.list_(pa.int32()))})

    # Bounded: the known features of MAX_TRAINING_ROWS texts.
    rows = sample.mapInArrow(encode, "toxic int, present array<int>, twin array<int>").toArrow()
    encoded = sorted(zip(rows["toxic"].to_pylist(), rows["present"].to_pylist(), rows["twin"].to_pylist(),
                         strict=True), key=lambda row: (row[0], row[1], row[2] or []))
    weights, intercept = fit_weights(encoded, len(features))
    return dict(zip(features, weights.tolist(), strict=True)), intercept


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with ``score`` (0 to 1) and ``predicted`` (1 from 0.3 up).

    Whole texts are scored. NULL and empty texts get the score of a text
    without any known feature; other columns, also NULL ones, pass through, but
    for columns named ``score`` or ``predicted``, which are replaced.
    """
    weights, intercept = train(docs, labels)
    kept = docs.drop("score", "predicted")
    at = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            logits = np.full(batch.num_rows, intercept)
            for i, text in enumerate(batch.column(at).to_pylist()):
                found: set[str] = set()
                for word in _words(text):
                    hits = known.get(word)
                    if hits is None:
                        hits = tuple(f for f in word_features(word) if f in weights)
                        if len(known) < CACHED_WORDS:
                            known[word] = hits
                    if hits:
                        found.update(hits)
                logits[i] += sum(weights[f] for f in sorted(found))
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= DECISION).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return kept.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fold that training never saw."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")
