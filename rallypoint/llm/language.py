"""Language of texts by prediction by partial matching over bytes.

For each language a context tree holds how often each byte followed the one, two and three bytes
before it in sample texts. A text's exact code length under a language adds up, byte by byte, the bits
of the longest known context; a byte new to a context costs that context's escape and is coded in the
next shorter one. The statistics stay frozen while texts are scored, and the language with the
shortest code wins. Letters are folded to lower case, and everything else in ASCII to a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from rallypoint.llm.textblocks import Block, blocks

SAMPLE = 600
_PAD = 3
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [b if chr(b).isalpha() else 0x20 for b in range(128)]


def _padded(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with three spaces before every text, and each text's start; its end is the next one's start less the spaces."""
    at = np.repeat(block.offsets[:-1], _PAD)
    data = np.insert(_FOLD[block.data], at, 0x20)
    return data, block.offsets + _PAD * np.arange(1, len(block) + 2)


def _folded(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, seen): four neighbouring bytes as one number, counted by language."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in dict.fromkeys(langs):
            for block in blocks(_folded(batch.column("text").filter(pa.array(langs == lang)))):
                data, _ = _padded(block)
                d = data.astype(np.int64)
                grams, seen = np.unique(d[:-3] << 24 | d[1:-2] << 16 | d[2:-1] << 8 | d[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(seen)], ["lang", "gram", "seen"])


@dataclass
class ContextTrees:
    """Frozen trees of all languages on one alphabet.

    `child[k]` leads from a gram of k symbols and the next symbol to the gram of k + 1 symbols; the
    last entry of each table stands for grams that no language holds. `cost[k]` has the bits of a
    gram's last symbol after the ones before, `escape[k]` the bits of leaving the gram as a context.
    """

    langs: list[str]
    code: np.ndarray
    width: int
    child: list[np.ndarray]
    cost: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def build(cls, langs: list[str], lang: np.ndarray, gram: np.ndarray, seen: np.ndarray) -> ContextTrees:
        known = np.unique(gram & 0xFF)
        code = np.full(256, len(known), np.int64)
        code[known] = np.arange(len(known))
        width, counts, of = len(known) + 1, [], []
        symbols = np.stack([code[gram >> s & 0xFF] for s in (24, 16, 8, 0)])
        for k in range(1, 5):
            key = np.zeros(len(gram), np.int64)
            for row in symbols[4 - k :]:
                key = key * width + row
            keys, where = np.unique(key, return_inverse=True)
            table = np.zeros((len(keys), len(langs)))
            np.add.at(table, (where, lang), seen)
            counts.append(table)
            of.append(keys)
        child, cost, escape = [np.append(np.full(width, len(of[0])), 0)], [], []
        child[0][of[0]] = np.arange(len(of[0]))
        shorter = np.full((width, len(langs)), 8.0)
        for k, (keys, table) in enumerate(zip(of, counts, strict=True)):
            context = np.searchsorted(of[k - 1], keys // width) if k else np.zeros(len(keys), np.int64)
            n = len(of[k - 1]) if k else 1
            if k:
                known_context = (context < n) & (of[k - 1][np.minimum(context, n - 1)] == keys // width)
                context = np.where(known_context, context, n)
            total, kinds = np.zeros((n + 1, len(langs))), np.zeros((n + 1, len(langs)))
            np.add.at(total, context, table)
            np.add.at(kinds, context, table > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                leave = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                coded = -np.log2(table / (total + kinds)[context])
            last = keys % width if k < 2 else np.searchsorted(of[k - 1], keys % width**k)
            bits = np.where(table > 0, coded, leave[context] + shorter[last])
            cost.append(np.vstack([bits, np.full(len(langs), np.nan)]).astype(np.float32))
            escape.append(leave.astype(np.float32))
            shorter = bits
            if k:
                step = np.full((n + 1) * width, len(keys), np.int32)
                step[context * width + keys % width] = np.arange(len(keys))
                step[n * width :] = len(keys)
                child.append(step)
        return cls(langs, code, width, child, cost, escape)

    def bits(self, block: Block) -> np.ndarray:
        """Code length of every text under every language."""
        data, starts = _padded(block)
        codes = self.code[data]
        grams = [self.child[0][codes]]
        for k in range(1, 4):
            before = np.concatenate([[len(self.cost[k - 1]) - 1], grams[-1][:-1]])
            grams.append(self.child[k][before * self.width + codes])
        total = np.take(self.cost[3], grams[3], axis=0)
        todo = np.flatnonzero(grams[3] == len(self.cost[3]) - 1)
        owed = np.zeros((len(todo), len(self.langs)), np.float32)
        for k in (2, 1, 0):
            context = np.where(todo > 0, grams[k][todo - 1], len(self.cost[k]) - 1)
            owed += self.escape[k + 1][context]
            here = grams[k][todo]
            known = here < len(self.cost[k]) - 1
            total[todo[known]] = owed[known] + self.cost[k][here[known]]
            todo, owed = todo[~known], owed[~known]
        total[todo] = owed + self.escape[0][0] + 8
        sums = np.vstack([np.zeros(len(self.langs)), np.cumsum(total, axis=0, dtype=np.float64)])
        return sums[starts[1:] - _PAD] - sums[starts[:-1]]


def smallest_hashes(rows: DataFrame, sample: int) -> DataFrame:
    """`doc_id` and `lang` of the `sample` rows of each language whose ids have the smallest hashes.

    Only the share of hashes that holds about four times the sample is ranked, so a language's ranking
    does not grow with its rows. Where ids repeat very often, fewer rows than `sample` may come back.
    """
    rows = rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    low = rows.join(F.broadcast(sizes), "lang").where(F.col("hash").cast("double") <= F.lit(2.0**66 * sample) / F.col("size") - F.lit(2.0**63))
    ranked = low.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id")))
    return ranked.where(F.col("n") <= sample).select("doc_id", "lang")


def learn(docs: DataFrame, learn_from: Column, sample: int = SAMPLE) -> ContextTrees | None:
    """Context trees from `sample` documents of each language, those with the smallest id hashes.

    Only rows where `learn_from` holds and `lang` and `text` are not null count. None without such rows.
    """
    rows = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    chosen = smallest_hashes(rows, sample).select("doc_id").distinct()
    texts = docs.where(learn_from & F.col("lang").isNotNull()).select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    seen = texts.select("lang", "text").mapInArrow(_grams, "lang string, gram long, seen long").groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas()
    if seen.empty:
        return None
    langs = sorted(seen["lang"].unique())
    return ContextTrees.build(langs, seen["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(), seen["gram"].to_numpy(), seen["seen"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` of every document, from its text alone.

    The score is the winner's share of the probability that all languages give the text. A text that is
    null or has no letter gets `und` and 0, as does every text when nothing was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = np.full(batch.num_rows, "und", dtype=object), np.zeros(batch.num_rows)
            text = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for block in blocks(_folded(text), 1_500_000) if trees else ():
                bits = trees.bits(block)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                own = slice(block.first, block.last)
                langs[own] = np.where(letters[own], np.array(trees.langs, dtype=object)[best], "und")
                scores[own] = np.where(letters[own], share, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
