"""Whole texts of Arrow batches as flat byte arrays, and their words as 64-bit hashes.

Operators that scan every byte of a corpus work on blocks: the texts of a few rows back to back
in one uint8 array, with row offsets. A block holds about `BLOCK_BYTES`, or one longer text, so a
task's memory does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1_000_000
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@dataclass
class Block:
    """Rows `first` to `last` of a batch: their UTF-8 bytes and the offsets between rows."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def blocks(column: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield Block(first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def runs(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of maximal runs of one class that don't cross a row."""
    if not len(classes):
        return np.zeros(0, np.int64)
    change = np.empty(len(classes), dtype=bool)
    change[0] = True
    np.not_equal(classes[1:], classes[:-1], out=change[1:])
    change[offsets[:-1][offsets[:-1] < len(classes)]] = True
    return np.flatnonzero(change)


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `count` powers of the hash step and of its inverse."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, x)]), dtype=np.uint64) for x in (_STEP, _BACK))


def run_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; runs cover the data without gaps."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, back = _powers(1 + max(BLOCK_BYTES, 1 << (len(data) - 1).bit_length() if len(data) > BLOCK_BYTES else 0))
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    codes *= powers[1 : len(data) + 1]
    return mixed(np.add.reduceat(codes, starts) * back[starts])


@dataclass
class Words:
    """Words of a block in order: hash, byte span in the block, and the words before each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(block: Block, lower: bool = False) -> Words:
    """Words `[^\\x20\\x09-\\x0D]+` of a block; `lower` folds A-Z."""
    space = SPACE[block.data]
    starts = runs(space, block.offsets)
    hashes, ends = run_hashes(block.data, starts, lower), np.append(starts[1:], len(block.data))
    kept = ~space[starts] if len(starts) else np.zeros(0, bool)
    starts, ends, hashes = starts[kept], ends[kept], hashes[kept]
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every `n` neighbouring words, by the position of the first."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * _STEP + hashes[i : i + count]
    return mixed(total)


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of `df` followed by the named columns."""
    more = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return StructType([*df.schema.fields, *more.fields])


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each value of `key` as one table, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key)
        cuts = [0, *(np.flatnonzero(~np.asarray(pa.compute.equal(values[1:], values[:-1]))) + 1).tolist(), batch.num_rows]
        if held and held[-1].column(key)[-1] != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
