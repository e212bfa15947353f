"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Every word bucket has a fixed sparse random index vector. A word's context vector is the sum of its
neighbours' index vectors over the training texts; a document is described by the mean and the spread
of its words' context vectors. A two-layer network turns that into a probability, and a temperature
fitted on rows kept out of its training makes the probability calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.llm.textblocks import SPACE, Block, blocks, run_hashes, runs, schema_with

SAMPLE = 6_000
WORDS = 1 << 14
SIZE = 48
WINDOW = 2
HIDDEN = 24
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*range(0x30, 0x3A)]] = 1
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 2
_CLASS[SPACE] = 3


def _index_vectors() -> np.ndarray:
    """Two entries of 1 and two of -1 for every word bucket, the same in every process."""
    rng = np.random.default_rng(11)
    table, rows = np.zeros((WORDS, SIZE), np.float32), np.arange(WORDS)
    for sign in (1, 1, -1, -1):
        table[rows, rng.integers(0, SIZE, WORDS)] += sign
    return table


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of a block's letter, digit and sign runs, and the tokens before each row."""
    classes = _CLASS[block.data]
    starts = runs(classes, block.offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(block) + 1, np.int64)
    buckets = (run_hashes(block.data, starts) >> np.uint64(50)).astype(np.int64)
    solid = classes[starts] != 3
    starts = starts[solid]
    return buckets[solid], np.searchsorted(starts, block.offsets)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, vectors): this task's sums of neighbours' index vectors, in parts of the word table."""
    index, total = _index_vectors(), np.zeros((WORDS, SIZE), np.float32)
    for batch in batches:
        for block in blocks(batch.column("text")):
            buckets, offsets = _tokens(block)
            row = np.repeat(np.arange(len(block)), np.diff(offsets))
            for k in range(1, WINDOW + 1):
                same = np.flatnonzero(row[k:] == row[:-k])
                for at in np.array_split(same, len(same) // 200_000 + 1):
                    np.add.at(total, buckets[at], index[buckets[at + k]])
                    np.add.at(total, buckets[at + k], index[buckets[at]])
    parts = np.split(total, 64)
    yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "vectors"])


def _pooled(vectors: np.ndarray, block: Block) -> np.ndarray:
    """Mean and standard deviation of the word vectors of every text; zeros for a text without words."""
    buckets, offsets = _tokens(block)
    out = np.zeros((len(block), 2 * SIZE), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b > a:
            v = vectors[buckets[a:b]]
            out[i, :SIZE] = mean = v.mean(axis=0)
            out[i, SIZE:] = np.sqrt(np.maximum(np.einsum("ij,ij->j", v, v) / len(v) - mean**2, 0))
    return out


@dataclass
class QualityModel:
    """Word vectors and the network's weights; `temperature` divides its output."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled - self.centre) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def scores(self, block: Block) -> np.ndarray:
        z = self.logits(_pooled(self.vectors, block)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -50, 50).astype(np.float64)))


def _train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(5)
    held = np.arange(len(y)) % 5 == 4
    model = QualityModel(vectors, x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-3, rng.normal(0, 0.1, (x.shape[1], HIDDEN)).astype(np.float32),
                         np.zeros(HIDDEN, np.float32), rng.normal(0, 0.1, HIDDEN).astype(np.float32), 0.0)
    a, t = ((x - model.centre) / model.scale)[~held], y[~held]
    moments = [[0.0, 0.0] for _ in range(4)]
    for step in range(1, steps + 1):
        h = np.tanh(a @ model.w1 + model.b1)
        p = 1 / (1 + np.exp(-np.clip(h @ model.w2 + model.b2, -50, 50)))
        d = (p - t) / len(t)
        back = np.outer(d, model.w2) * (1 - h**2)
        grads = [a.T @ back + 1e-4 * model.w1, back.sum(axis=0), h.T @ d + 1e-4 * model.w2, d.sum()]
        for m, g, name in zip(moments, grads, ("w1", "b1", "w2", "b2"), strict=True):
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
            setattr(model, name, getattr(model, name) - 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8))
    z, t = (model.logits(x[held]), y[held]) if held.any() else (model.logits(x), y)
    loss = lambda temperature: np.mean(np.logaddexp(0, z / temperature) - t * z / temperature)
    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on `sample` labelled documents, those with the smallest id hashes.

    `labels` has `doc_id` and `quality` (0 or 1); null labels and texts are left out. None when the
    sample lacks one of the two labels.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = storage.cut_lineage(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    parts = texts.select("text").repartition(8).mapInArrow(_contexts, "part int, vectors binary").toPandas()
    vectors = np.zeros((64, WORDS // 64, SIZE), np.float32)
    for part, data in zip(parts["part"], parts["vectors"], strict=True):
        vectors[part] += np.frombuffer(data, np.float32).reshape(-1, SIZE)
    vectors = vectors.reshape(WORDS, SIZE)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.concatenate([_pooled(vectors, b) for b in blocks(batch.column("text"))]) if batch.num_rows else np.zeros((0, 2 * SIZE), np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int32()), pa.array([v.tobytes() for v in x], pa.binary())], ["doc_id", "quality", "x"])

    rows = texts.mapInArrow(pooled, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, x binary").toPandas().sort_values("doc_id")
    y = rows["quality"].to_numpy().astype(np.float32)
    if len(set(y.tolist())) < 2:
        return None
    return _train(vectors, np.stack([np.frombuffer(v, np.float32) for v in rows["x"]]), y)


def score(docs: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """All columns of `docs` and the probability of good quality, from the text alone, as column `name`.

    Null and empty texts are scored as texts without words. Without a model every score is 0.5.
    A column of `docs` with that name is replaced.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for block in blocks(batch.column("text")) if model else ():
                scores[block.first : block.last] = model.scores(block)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(run, schema_with(docs, **{name: "double"}))
