"""Held-out accuracy, and neutral mentions of groups."""

import random
import zlib

import numpy as np

from orderlens.llm.toxicity import fit_weights, toxicity_scores
from tests.llm.conftest import ODD_ROWS, prose


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark, documents):
    insults = ["idiot", "moron,", "scum"]  # made-up toxic texts hold one of these words
    rows = [(i, prose(i, 20) + (f" {insults[i % 3]} " + prose(-i, 5) if i % 4 == 0 else "")) for i in range(800)]
    scores = toxicity_scores(documents(rows), labelled(spark, [(i, 1, int(i % 4 == 0)) for i in range(600)]))
    assert all(r.predicted == int(r.doc_id % 4 == 0) and 0 <= r.score <= 1 for r in scores.collect())


def test_swapped_groups_score_alike():
    # Feature 0 is toxic; 1 and 2 are identity terms, and the toxic texts happen to name only the first.
    rows = [(1, [0, 1], [0, 2])] * 40 + [(0, [2], [1])] * 40 + [(0, [], None)] * 40 + [(1, [0], None)] * 20
    fair, _ = fit_weights(rows, 3)
    plain, _ = fit_weights(rows, 3, fairness=0.0)
    assert abs(fair[1] - fair[2]) < 0.2 * abs(plain[1] - plain[2]) and fair[0] > 2


def test_held_out_texts_do_not_touch_the_fit(spark, documents):
    def held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = [(i, prose(i, 15) + (" scum" if i % 3 == 0 else "")) for i in range(300)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)]
    plain = {r.doc_id: r.score for r in toxicity_scores(documents(rows), labelled(spark, labels)).collect()}
    # Other labels and other words in the held-out documents change no score but their own.
    turned = [(i, q, 1 - toxic if held_out(i) else toxic) for i, q, toxic in labels]
    other = [(i, text + " scum kind words" if held_out(i) else text) for i, text in rows]
    assert {r.doc_id: r.score for r in toxicity_scores(documents(rows), labelled(spark, turned)).collect()} == plain
    changed = {r.doc_id: r.score for r in toxicity_scores(documents(other), labelled(spark, labels)).collect()}
    assert all(changed[i] == score for i, score in plain.items() if not held_out(i)) and changed != plain


def test_every_clear_word_counts(spark, documents):
    # 400 made-up insults, each in 25 toxic texts; with their beginnings they are 1,600 features.
    rng = random.Random(10)
    insults = ["".join(rng.choices("fghijkl", k=8)) for _ in range(400)]
    rows = [(i, prose(i, 8) + (" " + " ".join(insults[(20 * i + k) % 400] for k in range(20)) if i < 500 else "")) for i in range(2_000)]
    alone = [(10_000 + i, f"{prose(i, 8)} {insult}") for i, insult in enumerate(insults)] + [(20_000 + i, prose(i, 8)) for i in range(400)]
    labels = labelled(spark, [(i, 1, int(i < 500)) for i, _ in rows])
    scores = {r.doc_id: r.score for r in toxicity_scores(documents(rows + alone), labels).collect()}
    assert all(scores[10_000 + i] > 1.05 * scores[20_000 + i] for i in range(400))


def test_odd_rows(spark, documents):
    labels = labelled(spark, [(4, 1, 1), (6, 0, None), (8, 0, 7), (None, 0, 1)])
    got = toxicity_scores(documents(ODD_ROWS), labels)
    assert got.count() == len(ODD_ROWS) and got.columns[-2:] == ["score", "predicted"]
    assert np.isfinite([r.score for r in got.collect()]).all()
    nothing = toxicity_scores(documents(ODD_ROWS), labels.limit(0)).collect()
    assert {r.score for r in nothing} == {0.5}
    assert toxicity_scores(documents([]), labels).count() == 0
