"""The toxicity classifier: held-out accuracy on made-up texts, calibration, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rallypoint.llm import toxicity

# Invented words: plain ones, and insults that only the labels give away.
PLAIN = [a + b + c for a in ["ba", "ke", "li", "mo"] for b in ["nu", "ra", "sé"] for c in ["", "n", "der", "tis"]]
INSULTS = ["grubwort", "snarvel", "plonk", "drossig"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Labelled texts; a third of the toxic ones have a single insult in a long text."""
    rng = random.Random(6)
    out = []
    for i in range(900):
        toxic, words = int(i % 6 == 0), rng.choices(PLAIN, k=rng.randint(20, 400))
        for _ in range(toxic * (1 if i % 18 == 0 else rng.randint(2, 6))):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append((i, " ".join(words).capitalize() + ".", toxic))
    return out


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id % 4 <> 2"))


def test_held_out_accuracy(spark, rows, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(found[i], toxic) for i, _, toxic in rows if i % 4 == 2]
    assert all(0 <= s <= 1 for s, _ in held)
    assert np.mean([(s >= 0.3) == toxic for s, toxic in held]) > 0.97


def test_odd_texts_and_independence_of_neighbours(spark, rows, model):
    texts = [None, "", " \n", "!", "you plonk", "YOU " * 50_000, "plonk", "pl0nk snarv3l", *[t for _, t, _ in rows[:40]]]
    alone = np.concatenate([toxicity.features(pa.array([t], pa.string()), model.lexicon) for t in texts])
    assert np.array_equal(alone, toxicity.features(pa.array(texts), model.lexicon))
    assert not alone[:3].any()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert found[0] == found[1] == found[2] and len(found) == len(texts)


def test_isotonic_steps_are_the_closest_rising_ones():
    rng = np.random.default_rng(2)
    score, y = rng.integers(0, 12, 60).astype(float), rng.integers(0, 2, 60).astype(float)
    x, fitted = toxicity.isotonic(score, y)
    assert (np.diff(x) > 0).all() and (np.diff(fitted) > 0).all()
    # The value at i is the largest over starts of the smallest mean over ends.
    levels = np.unique(score)
    mean = lambda a, b: y[(score >= levels[a]) & (score <= levels[b])].mean()
    want = [max(min(mean(a, b) for b in range(i, len(levels))) for a in range(i + 1)) for i in range(len(levels))]
    assert np.allclose(np.unique(np.round(want, 9)), fitted)


def test_missing_labels_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:30], "doc_id long, text string, toxic int")
    assert toxicity.learn(docs, docs.select("doc_id", "toxic").where("toxic = 0")) is None
    assert toxicity.learn(docs.limit(0), docs.select("doc_id", "toxic").limit(0)) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), None).count() == 0
    labels = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(30)] * 2, "doc_id long, toxic int")
    assert toxicity.learn(docs, labels) is not None
