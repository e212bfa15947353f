"""Benchmark passages in documents by greedy string tiling.

Rolling hashes of every five neighbouring words of the benchmark items are the seeds. Documents are
scanned once for words that start a seed; hits are joined to the seeds by hash. For each document and
item the longest common word sequences are then marked one after the other, none overlapping another,
and the share of the item's words under marks says how much of it the document holds, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import heapq
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.textblocks import Block, blocks, ngrams, run_hashes, runs

MIN_MATCH = 5
MIN_COVERAGE = 0.5
_SLOTS = 24
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _seeds(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word position and hash of every `size` neighbouring words, and the words of each row.

    Words are runs of letters and digits, so changed punctuation or spacing does not hide a match.
    """
    solid = _WORD[block.data]
    starts = runs(solid, block.offsets)
    hashes = run_hashes(block.data, starts)
    kept = solid[starts] if len(starts) else np.zeros(0, bool)
    hashes, offsets = hashes[kept], np.searchsorted(starts[kept], block.offsets)
    row = np.repeat(np.arange(len(block)), np.diff(offsets))
    grams = ngrams(hashes, size)
    inside = np.flatnonzero(row[: len(grams)] == row[size - 1 :]) if len(grams) else np.zeros(0, np.int64)
    return row[inside], inside - offsets[row[inside]], grams[inside], np.diff(offsets)


def _places(row: np.ndarray, at: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and hash of every different seed of a row, with the list of its word positions."""
    order = np.lexsort((at, grams, row))
    row, at, grams = row[order], at[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    first = np.flatnonzero(new)
    return row[first], grams[first], pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(at, pa.int32()))


def tiles(seeds: list[tuple[list[int], list[int]]], size: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiling of shared seeds, each given by its positions in the document and in the item.

    Returns (document position, item position, words), longest first; ties go to the earlier place.
    """
    doc_at = np.concatenate([np.repeat(np.array(d, np.int64), len(i)) for d, i in seeds])
    shift = doc_at - np.concatenate([np.tile(np.array(i, np.int64), len(d)) for d, i in seeds])
    order = np.lexsort((doc_at, shift))
    doc_at, shift = doc_at[order], shift[order]
    other = np.ones(len(order), bool)
    other[1:] = (shift[1:] != shift[:-1]) | (doc_at[1:] != doc_at[:-1])
    doc_at, shift = doc_at[other], shift[other]
    first = np.flatnonzero(np.concatenate([[True], (shift[1:] != shift[:-1]) | (doc_at[1:] != doc_at[:-1] + 1)]))
    words = np.diff(np.append(first, len(doc_at))) + size - 1
    heap = list(zip((-words).tolist(), doc_at[first].tolist(), (doc_at - shift)[first].tolist(), strict=True))
    heapq.heapify(heap)
    in_doc, in_item, out = set(), set(), []
    most = len({i + k for _, places in seeds for i in places for k in range(size)})
    while heap and len(in_item) + size <= most:
        n, d, i = heapq.heappop(heap)
        free, parts = 0, []
        for k in range(-n + 1):
            if k < -n and d + k not in in_doc and i + k not in in_item:
                free += 1
            else:
                if free >= size:
                    parts.append((-free, d + k - free, i + k - free))
                free = 0
        if parts == [(n, d, i)]:
            out.append((d, i, -n))
            in_doc.update(range(d, d - n))
            in_item.update(range(i, i - n))
        else:
            for part in parts:
                heapq.heappush(heap, part)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, size: int = MIN_MATCH) -> DataFrame:
    """Documents that hold at least `min_coverage` of a benchmark item's words in tiles of `size` words or more.

    One row per document and item: `doc_id`, `item_id`, `coverage`, `tiles` (document word, item word,
    words). Case and punctuation don't matter. Null texts hold nothing, and an item with fewer than
    `size` words can't be found. Repeated ids are joined into one row.
    """

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(pc.utf8_lower(batch.column("text").cast(pa.large_string()))):
                row, at, grams, words = _seeds(block, size)
                row, grams, at = _places(row, at, grams)
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row + block.first)), at, pa.array(words[row], pa.int32()), pa.array(grams.view(np.int64))],
                                                 ["item_id", "item_at", "item_words", "seed"])

    seeds = benchmark.select("item_id", "text").mapInArrow(
        item_seeds, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item_at array<int>, item_words int, seed long")
    used = np.zeros(1 << _SLOTS, bool)
    used[seeds.select(F.shiftrightunsigned("seed", 64 - _SLOTS).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    packed = np.packbits(used)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.unpackbits(packed).view(bool)
        for batch in batches:
            for block in blocks(pc.utf8_lower(batch.column("text").cast(pa.large_string()))):
                row, at, grams, _ = _seeds(block, size)
                hit = np.flatnonzero(used[(grams >> np.uint64(64 - _SLOTS)).astype(np.int64)])
                row, grams, at = _places(row[hit], at[hit], grams[hit])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row + block.first)), at, pa.array(grams.view(np.int64))], ["doc_id", "doc_at", "seed"])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("doc_at", pa.int32()), ("item_at", pa.int32()), ("words", pa.int32())]))
        for batch in batches:
            found = [tiles([(m["doc_at"], m["item_at"]) for m in x], size) for x in batch.column("matches").to_pylist()]
            share = [sum(t[2] for t in x) / n for x, n in zip(found, batch.column("item_words").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(share, pa.float64()), pa.array([[dict(zip(("doc_at", "item_at", "words"), t, strict=True)) for t in x] for x in found], shape)],
                                             ["doc_id", "item_id", "coverage", "tiles"])

    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    matches = docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInArrow(hits, f"doc_id {doc_type}, doc_at array<int>, seed long").join(seeds, "seed")
    pairs = matches.groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.collect_list(F.struct("doc_at", "item_at")).alias("matches"))
    return pairs.mapInArrow(tile, f"doc_id {doc_type}, item_id {item_type}, coverage double, tiles array<struct<doc_at:int,item_at:int,words:int>>").where(F.col("coverage") >= min_coverage)
