"""Toxicity classifier: boosted regression trees over dense features, with isotonic calibration.

Insults are learned, not listed: words, and beginnings of words, that labelled toxic texts hold far more often than
others form the lexicon. A document is then described by a few dozen numbers: how dense the entries of several
strengths are, how near they stand to a second person, how much is written in capitals, how many exclamation
marks and signs there are, and how many words look disguised (digits for letters, signs between letters,
stretched letters, or an entry that only shows once digits are read as letters).

The lexicon that describes a training text never comes from the fold of that text, so the trees learn what an
entry is worth in unseen texts. Probabilities are calibrated on predictions for folds left out of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.llm.textblocks import Block, blocks, run_hashes, runs, schema_with

SAMPLE = 20_000
FOLDS = 4
# Documents that must hold a lexicon entry, its largest share of other texts, and the log odds of the classes of entries.
HELD = 3
STRENGTHS = (1.5, 3.0, 4.5)
STEM_BYTES = 5
NEAR = 5
TREES, DEPTH, BINS, RATE = 80, 3, 32, 0.15
# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "usted", "vosotros"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[range(0x30, 0x3A)] = True
# Digits and signs that stand for letters.
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[list(b"013457@$!")] = list(b"oieastasi")


@dataclass
class Tokens:
    """Letter runs of a block: hashes of the words and of their beginnings, and the words before each row."""

    words: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    letter = _LETTER[data]
    starts = runs(letter, offsets)
    if not len(starts):
        return Tokens(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    kept, ends = letter[starts], np.append(starts[1:], len(data))
    hashes, starts, ends = run_hashes(data, starts)[kept], starts[kept], ends[kept]
    stems = np.zeros(len(starts), np.uint64)
    for k in range(STEM_BYTES):
        at = starts + k
        stems = (stems << np.uint64(8)) | np.where(at < ends, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
    return Tokens(hashes, stems, np.searchsorted(starts, offsets))


_YOU = np.unique(np.concatenate([_tokens(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())])).words for w in SECOND_PERSON]))


def _lowered(column: pa.Array) -> pa.Array:
    return pa.compute.utf8_lower(column.fill_null(""))


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entry, fold, toxic, held): in how many texts of this task each word and each beginning occurs."""
    for batch in batches:
        fold, toxic = batch.column("fold").to_numpy(), batch.column("toxic").to_numpy()
        for block in blocks(_lowered(batch.column("text"))):
            t = _tokens(block.data, block.offsets)
            row = np.repeat(np.arange(len(block)), np.diff(t.offsets))
            pairs = np.unique(np.stack([np.concatenate([t.words, t.stems]), np.concatenate([row, row]).astype(np.uint64)]), axis=1)
            row = pairs[1].astype(np.int64) + block.first
            kinds = np.stack([pairs[0], (fold[row] * 2 + toxic[row]).astype(np.uint64)])
            kinds, held = np.unique(kinds, axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds[0].view(np.int64)), pa.array(kinds[1].astype(np.int32)), pa.array(held)], ["entry", "kind", "held"])


@dataclass
class Lexicon:
    """Sorted entries with the log odds of a toxic text."""

    entries: np.ndarray
    odds: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.entries):
            return np.zeros(len(hashes), np.float32)
        at = np.minimum(np.searchsorted(self.entries, hashes), len(self.entries) - 1)
        return np.where(self.entries[at] == hashes, self.odds[at], 0)


def _lexicon(entries: np.ndarray, held: np.ndarray, texts: np.ndarray) -> Lexicon:
    """Entries that mark toxic texts, from the texts that hold them and all `texts`, others first."""
    odds = np.log((held[:, 1] + 0.2) / (texts[1] + 1)) - np.log((held[:, 0] + 0.5) / (texts[0] + 1))
    kept = np.flatnonzero((held[:, 1] >= HELD) & (odds >= STRENGTHS[0]))
    kept = kept[np.argsort(entries[kept])]
    return Lexicon(entries[kept], odds[kept].astype(np.float32))


def features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of numbers for every text, from that text alone; null and empty texts have zeros."""
    rows = []
    for small in blocks(_lowered(column)):
        written = next(blocks(column.slice(small.first, len(small)), most=1 << 62))
        rows.append(_features(written, small, lexicon))
    return np.concatenate(rows) if rows else np.zeros((0, 1), np.float32)


def _places(found: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Where `found` holds for `width` neighbouring bytes of one text, by the first of them."""
    found = found.copy()
    for k in range(1, width):
        last = offsets[1:-1] - k
        found[last[(last >= 0) & (last < len(found))]] = False
    return np.flatnonzero(found)


def _features(block: Block, small: Block, lexicon: Lexicon) -> np.ndarray:
    def per_row(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets)).astype(np.float32)

    t, read = _tokens(small.data, small.offsets), _tokens(_READ_AS[small.data], small.offsets)
    number = np.diff(t.offsets).astype(np.float32)
    out = [np.log1p(number)]
    every = np.maximum(number, 1)
    odds = lexicon.of(t.words)
    for value in (odds, lexicon.of(t.stems)):
        for strength in STRENGTHS:
            hits = per_row(np.flatnonzero(value >= strength), t.offsets)
            out += [hits / every, np.log1p(hits)]
        filled = np.append(value, 0)
        out.append(np.where(number > 0, np.maximum.reduceat(filled, np.minimum(t.offsets[:-1], len(value))), 0))

    strong = np.flatnonzero(odds >= STRENGTHS[1])
    you = np.flatnonzero(np.isin(t.words, _YOU))
    # Numbers of words with a gap between texts, so that nothing is near a word of another text.
    at = np.arange(len(odds)) + (NEAR + 1) * np.repeat(np.arange(len(small)), np.diff(t.offsets))
    near = np.searchsorted(at[you], at[strong] + NEAR, side="right") > np.searchsorted(at[you], at[strong] - NEAR)
    out += [per_row(strong[near], t.offsets) / every, per_row(you, t.offsets) / every]

    data, size = block.data, np.maximum(np.diff(block.offsets), 1).astype(np.float32)
    capital = (data >= 0x41) & (data <= 0x5A)
    letters = np.maximum(per_row(np.flatnonzero(_LETTER[data]), block.offsets), 1)
    out.append(per_row(np.flatnonzero(capital), block.offsets) / letters)
    out.append(per_row(_places(capital[1:] & capital[:-1], block.offsets, 2), block.offsets) / letters)
    for marks in (b"!", b"?", b"#*$%&@|<>_"):
        out.append(per_row(np.flatnonzero(np.isin(data, list(marks))), block.offsets) / size)

    low = small.data
    letter, other = _LETTER[low], (low > 0x20) & ~_LETTER[low] & (low != 0x27) & (low != 0x2D)
    out.append(per_row(_places(letter[:-2] & other[1:-1] & letter[2:], small.offsets, 3), small.offsets) / every)
    out.append(per_row(_places(letter[:-2] & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:]), small.offsets, 3), small.offsets) / every)
    disguised = per_row(np.flatnonzero(lexicon.of(read.words) >= STRENGTHS[1]), read.offsets) - per_row(strong, t.offsets)
    out.append(np.maximum(disguised, 0) / every)
    return np.stack(out, axis=1).astype(np.float32)


@dataclass
class Trees:
    """Boosted trees of equal depth: feature, threshold and leaf values by tree, nodes in breadth order."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - 2**DEPTH + 1]
        return total


def _boost(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees to the logistic loss by its gradient and curvature in histograms of every feature."""
    limits = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    # Rare values decide here, so the upper half of the bins divides the values above zero.
    for j in range(x.shape[1]):
        positive = x[x[:, j] > 0, j]
        if len(positive):
            limits[BINS // 2 :, j] = np.quantile(positive, np.linspace(0, 1, BINS // 2 + 1)[:-2])
            limits[BINS // 2 - 1, j] = 0
        limits[:, j].sort()
    binned = np.stack([np.searchsorted(limits[:, j], x[:, j]) for j in range(x.shape[1])], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base, n = float(np.log(share / (1 - share))), x.shape[1]
    z, trees = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-z))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, limit = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf, np.float32)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            cell = (((node - first)[:, None] * n + np.arange(n)) * BINS + binned).ravel()
            grad, curve = (np.bincount(cell, np.repeat(v, n), width * n * BINS).reshape(width, n, BINS).cumsum(axis=2) for v in (g, h))
            left = grad[:, :, :-1] ** 2 / (curve[:, :, :-1] + 1)
            right = (grad[:, :, -1:] - grad[:, :, :-1]) ** 2 / (curve[:, :, -1:] - curve[:, :, :-1] + 1)
            gain = (left + right - grad[:, :, -1:] ** 2 / (curve[:, :, -1:] + 1)).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            feature[first : first + width] = best // (BINS - 1)
            limit[first : first + width] = np.where(split, limits[best % (BINS - 1), best // (BINS - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
        node -= 2**DEPTH - 1
        leaf = RATE * np.bincount(node, g, 2**DEPTH) / (np.bincount(node, h, 2**DEPTH) + 1)
        z += leaf[node]
        trees.append((feature, limit, leaf))
    return Trees(base, *(np.stack(part) for part in zip(*trees, strict=True)))


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps closest to the labels: the mean score and mean label of every pool, for interpolation."""
    levels, level, number = np.unique(score, return_inverse=True, return_counts=True)
    pools: list[list[float]] = []
    for pool in zip(np.bincount(level, y).tolist(), (levels * number).tolist(), number.tolist(), strict=True):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][0] / pools[-2][2] >= pools[-1][0] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    labels, scores, number = np.array(pools).T
    return scores / number, labels / number


@dataclass
class ToxicityModel:
    """The lexicon, the trees, and the calibration steps."""

    lexicon: Lexicon
    trees: Trees
    steps: tuple[np.ndarray, np.ndarray]

    def scores(self, column: pa.Array) -> np.ndarray:
        return np.interp(self.trees.logits(features(column, self.lexicon)), *self.steps).clip(0, 1)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit on `sample` labelled documents, those with the smallest id hashes.

    `labels` has `doc_id` and `toxic` (0 or 1); null labels and texts are left out, and a document with both labels
    counts as toxic. None when the sample lacks one of the labels.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Equal texts share a fold: a copy must not teach the lexicon that describes it.
    texts = storage.cut_lineage(texts.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")))
    counts = texts.groupBy("fold", "toxic").count().collect()
    total = np.zeros((FOLDS, 2), np.int64)
    for row in counts:
        total[row["fold"], row["toxic"]] = row["count"]
    if not total.sum(axis=0).all():
        return None
    entries = texts.select("text", "fold", "toxic").mapInArrow(_entry_counts, "entry long, kind int, held long").groupBy("entry").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("held"))), F.lit(0)).alias(f"k{k}") for k in range(2 * FOLDS)])
    entries = entries.where(" + ".join(f"k{k}" for k in range(1, 2 * FOLDS, 2)) + f" >= {HELD}").toArrow()
    held = np.stack([entries.column(f"k{k}").to_numpy() for k in range(2 * FOLDS)], axis=1).reshape(-1, FOLDS, 2)
    entries = entries.column("entry").to_numpy().view(np.uint64)
    without = [_lexicon(entries, held.sum(axis=1) - held[:, f], total.sum(axis=0) - total[f]) for f in range(FOLDS)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch.column("fold").to_numpy()
            for f in np.unique(fold):
                part = batch.filter(pa.array(fold == f))
                x = features(part.column("text"), without[f])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("fold"), part.column("toxic"), pa.array([v.tobytes() for v in x], pa.binary())], ["doc_id", "fold", "toxic", "x"])

    rows = texts.mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fold int, toxic int, x binary").toPandas().sort_values(["doc_id", "x"])
    x, y, fold = np.stack([np.frombuffer(v, np.float32) for v in rows["x"]]), rows["toxic"].to_numpy().astype(np.float64), rows["fold"].to_numpy()
    unseen = np.zeros(len(y))
    for f in np.unique(fold):
        other = fold != f
        unseen[~other] = _boost(x[other] if other.any() else x, y[other] if other.any() else y).logits(x[~other])
    return ToxicityModel(_lexicon(entries, held.sum(axis=1), total.sum(axis=0)), _boost(x, y), isotonic(unseen, y))


def score(docs: DataFrame, model: ToxicityModel | None, name: str = "score") -> DataFrame:
    """All columns of `docs` and the probability that the text is toxic, from the text alone, as column `name`.

    Null and empty texts are scored as texts without words. Without a model every score is 0.
    A column of `docs` with that name is replaced.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text")) if model and batch.num_rows else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(run, schema_with(docs, **{name: "double"}))
