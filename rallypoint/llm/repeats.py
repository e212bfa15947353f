"""Exact removal of long byte strings that occur more than once in a corpus, and the groups they form.

A suffix array of a whole corpus fits no machine, so the work is dealt out by content. Within every
string of the given length the smallest hash of a short gram is its anchor; equal strings have the
same anchor at the same place. Each anchor answers for a run of neighbouring strings, and runs that
are equal as a whole are counted, not compared. One run of each kind goes with its text to the task of
its anchor. There the suffixes are sorted, with the lengths of the prefixes that neighbours share, and
a stack scan builds the tree of common-prefix intervals. An interval whose suffixes are preceded by
different bytes is a maximal repeat; any other is the inner part of one that begins further left.

An anchor with very many runs, as at the ends of a passage that a large part of the corpus holds, would
be too much for one task. Its strings are dealt out singly, by their own hashes, and equal ones are
put together before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.llm.textblocks import Block, blocks, by_group, mixed

LENGTH = 200
GRAM = 24
RUNS_IN_TASK = 4_000
_CHUNK = 1_000_000
_BORDER = 0xFF  # stands in no UTF-8 text
_SPAN = ["doc_id", "lo", "start", "end"]
_DEALT = ["anchor", *_SPAN, "text"]
_PLACE = np.uint64(28)
_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {k: np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in (1, 2, 4, 8)}
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _shifted(x: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([x[by:], np.full(min(by, len(x)), np.iinfo(x.dtype).max, x.dtype)])


def _hashes(codes: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Hashes of the strings from `lo` to before `hi`, from the codes of all bytes."""
    powers, back = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), x)]), dtype=np.uint64) for x in (_STEP, _BACK))
    total = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[:-1], dtype=np.uint64)])
    return (total[hi] - total[lo]) * back[lo]


def anchors(block: Block, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: row, first and last start in the text, anchor hash, hash of the run's text."""
    data, size = block.data, len(block.data)
    starts = np.repeat(block.offsets[:-1], np.diff(block.offsets))
    valid = np.arange(size) + length <= np.repeat(block.offsets[1:], np.diff(block.offsets))
    if not valid.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    codes = _CODES[data]
    gram = codes
    for by in (1, 2, 4):
        gram = gram * _POWERS[by] + _shifted(gram, by)
    eight = gram
    for by in (8, 16):
        gram = gram * _POWERS[8] + _shifted(eight, by)
    gram = mixed(gram)
    least = (gram >> _PLACE << _PLACE) | np.arange(size, dtype=np.uint64)
    width, by = length - GRAM + 1, 1
    while by * 2 <= width:
        least = np.minimum(least, _shifted(least, by))
        by *= 2
    least = np.minimum(least, _shifted(least, width - by))
    at = np.flatnonzero(valid)
    chosen = (least[at] & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1) | (starts[at[1:]] != starts[at[:-1]])
    first = np.flatnonzero(new)
    lo, hi, place = at[first], at[np.append(first[1:], len(at)) - 1], chosen[first]
    text = mixed(_hashes(codes, lo, hi + length) + mixed((place - lo).astype(np.uint64) << np.uint64(32) | (hi - lo).astype(np.uint64)))
    row = np.searchsorted(block.offsets, lo, side="right") - 1
    return row, lo - block.offsets[row], hi - block.offsets[row], gram[place], text


@dataclass
class Repeats:
    """Maximal repeats: suffix starts, the longest repeat at each, and size and next shorter repeat of every repeat."""

    starts: np.ndarray
    longest: np.ndarray
    sizes: np.ndarray
    shorter: np.ndarray


def _interval_tree(shared: list[int], left: list[int], length: int) -> tuple[list[int], list[int], list[int]]:
    """Stack scan of sorted suffixes: `shared` bytes with the next one, `left` the byte before each.

    Open intervals lie on the stack with their size, least and greatest left byte, the suffixes that have
    no repeat yet and the repeats that have no shorter one yet. Both move up until an interval is maximal.
    """
    longest, sizes, shorter = [-1] * len(left), [], []
    stack: list[tuple] = []
    for i, size in enumerate(shared):
        least = greatest = left[i]
        suffixes, inner = [i], []
        while stack and stack[-1][0] > size:
            n, a, b, others, more = stack.pop()
            least, greatest = min(a, least), max(b, greatest)
            others += suffixes
            more += inner
            suffixes, inner = others, more
            if least < greatest or greatest == _BORDER:
                for j in suffixes:
                    longest[j] = len(sizes)
                for j in inner:
                    shorter[j] = len(sizes)
                suffixes, inner = [], [len(sizes)]
                sizes.append(n)
                shorter.append(-1)
        if size < length:
            continue
        if stack and stack[-1][0] == size:
            _, a, b, others, more = stack.pop()
            least, greatest = min(a, least), max(b, greatest)
            others += suffixes
            more += inner
            suffixes, inner = others, more
        stack.append((size, least, greatest, suffixes, inner))
    return longest, sizes, shorter


def maximal_repeats(texts: list[bytes], length: int = LENGTH) -> Repeats:
    """Maximal repeats of `length` bytes or more in UTF-8 texts; starts count from the first text, with a border byte before each.

    Suffixes are ranked by 8, 16, ... bytes by doubling. Those that share `length` bytes and are preceded
    by different bytes are sorted in full; the ranks also give the length of the prefix that neighbours share.
    """
    data = np.frombuffer(bytes([_BORDER]) + bytes([_BORDER]).join(texts) + bytes([_BORDER]), np.uint8)
    borders = np.flatnonzero(data == _BORDER)
    rest = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(data) - 1)
    starts = np.flatnonzero((rest >= length) & (data[:-1] != _BORDER))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    bytes_ = np.zeros(len(data), np.uint64)
    for k in range(8):
        bytes_ = bytes_ << np.uint64(8) | padded[k : k + len(data)]
    ranks, reach = [np.unique(bytes_, return_inverse=True)[1]], 8
    while reach * 2 <= length:
        after = np.concatenate([ranks[-1][reach:] + 1, np.zeros(min(reach, len(data)), np.int64)])
        ranks.append(np.unique(ranks[-1] << 32 | after, return_inverse=True)[1])
        reach *= 2
    top = ranks[-1]
    key = top[starts] << 32 | top[starts + length - reach]
    order = np.argsort(key, kind="stable")
    starts, key = starts[order], key[order]
    if len(key):
        bounds = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        left, held = data[starts - 1], np.diff(np.append(bounds, len(key)))
        least, greatest = np.minimum.reduceat(left, bounds), np.maximum.reduceat(left, bounds)
        starts = starts[np.repeat((held > 1) & ((least < greatest) | (greatest == _BORDER)), held)]
    if not len(starts):
        return Repeats(*(np.zeros(0, np.int64) for _ in range(4)))
    at = lambda ranked, places: ranked[np.minimum(places, len(data) - 1)]
    steps = -(-int(rest[starts].max()) // reach)
    starts = starts[np.lexsort([at(top, starts + k * reach) for k in reversed(range(steps))])]
    one, two = starts[:-1], starts[1:]
    shared = np.zeros(len(one), np.int64)
    for ranked, size in [(top, reach)] * steps + [(r, 8 << k) for k, r in reversed(list(enumerate(ranks[:-1])))]:
        shared += size * (at(ranked, one + shared) == at(ranked, two + shared))
    for size in (4, 2, 1):
        shared += size * ((at(bytes_, one + shared) ^ at(bytes_, two + shared)) >> np.uint64(64 - 8 * size) == 0)
    shared = np.minimum(shared, np.minimum(rest[one], rest[two]))
    longest, sizes, shorter = _interval_tree([*shared.tolist(), 0], data[starts - 1].tolist(), length)
    found = np.array(longest) >= 0
    return Repeats(starts[found], np.array(longest)[found], np.array(sizes, np.int64), np.array(shorter, np.int64))


def _spans(tables: list[pa.Table], length: int, nested: bool) -> pa.RecordBatch:
    """Repeated parts of runs that carry their text: the longest repeat at each place, or with `nested` all of them."""
    table = pa.concat_tables(tables).combine_chunks()
    texts = table.column("text").to_pylist()
    begin = np.cumsum([1, *(len(t) + 1 for t in texts)])
    found = maximal_repeats(texts, length)
    starts, repeat = [found.starts], [found.longest]
    while nested and len(starts[-1]):
        longer = found.shorter[repeat[-1]]
        starts.append(starts[-1][longer >= 0])
        repeat.append(longer[longer >= 0])
    starts, size = np.concatenate(starts), found.sizes[np.concatenate(repeat)]
    row = np.searchsorted(begin, starts, side="right") - 1
    lo = table.column("lo").to_numpy()[row]
    start = lo + starts - begin[row]
    return pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks().take(pa.array(row)), *(pa.array(x, pa.int32()) for x in (lo, start, start + size))], _SPAN)


def _strings(batch: pa.RecordBatch, length: int, nested: bool) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The strings of crowded anchors: spans of those found twice in the batch, and one string of each kind to compare elsewhere.

    Neighbouring spans of a run are put together unless `nested`.
    """
    texts = batch.column("text").to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    own = sizes - length + 1
    row = np.repeat(np.arange(len(texts)), own)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
    at = (np.cumsum(sizes) - sizes)[row] + offset
    key, first, kind, held = np.unique(mixed(_hashes(_CODES[np.frombuffer(b"".join(texts), np.uint8)], at, at + length)), return_index=True, return_inverse=True, return_counts=True)
    found = np.flatnonzero(held[kind] > 1)
    new = np.ones(len(found), bool)
    new[1:] = nested | (found[1:] != found[:-1] + 1) | (row[found[1:]] != row[found[:-1]])
    a = found[new]
    b = found[np.append(np.flatnonzero(new)[1:], len(found)) - 1] if len(found) else found
    ids, lo = batch.column("doc_id"), batch.column("lo").to_numpy()

    def rows(keys: np.ndarray, one: np.ndarray, last: np.ndarray, text: pa.Array) -> pa.RecordBatch:
        start = lo[row[one]] + offset[one]
        places = (pa.array(x, pa.int32()) for x in (lo[row[one]], start, start + last - one + length))
        return pa.RecordBatch.from_arrays([pa.array(mixed(keys).view(np.int64)), ids.take(pa.array(row[one])), *places, text], _DEALT)

    settled = pa.array([b""] * len(a), pa.binary())
    return rows(key[kind[a]] + a.astype(np.uint64), a, b, settled), rows(key, first, first, pa.nulls(len(first), pa.binary()))


def _compared(docs: DataFrame, length: int, nested: bool, runs_in_task: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All runs whose anchor is shared, their kinds with one run of each, and the repeats within those runs."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), 1_500_000):
                row, lo, hi, key, run = anchors(block, length)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row + block.first)), pa.array(lo, pa.int32()), pa.array(hi, pa.int32()), pa.array(key.view(np.int64)), pa.array(run.view(np.int64))],
                                                 ["doc_id", "lo", "hi", "anchor", "run"])

    # Counts are written before they are joined: Spark can split a hot key between two plain tables only.
    rows = storage.cut_lineage(docs.mapInArrow(runs, f"doc_id {kind}, lo int, hi int, anchor long, run long"))
    counts = storage.cut_lineage(rows.groupBy("anchor").agg(F.count("*").alias("all")).where("all > 1"))
    found = storage.cut_lineage(rows.join(counts, "anchor"))
    kinds = storage.cut_lineage(found.groupBy("anchor", "run", "all").agg(F.count("*").alias("held"), F.min(F.struct("doc_id", "lo", "hi")).alias("one")))

    crowded = F.col("all") > runs_in_task
    parts = kinds.where("held < all").select(F.when(~crowded, F.col("anchor")).alias("anchor"), "one.*").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("anchor", "lo", "hi"))).alias("parts"))
    cut = lambda x: F.struct(x["anchor"].alias("anchor"), x["lo"].alias("lo"), F.substring(F.col("text").cast("binary"), x["lo"] + 1, x["hi"] - x["lo"] + length).alias("text"))
    texts = docs.join(parts.hint("merge"), "doc_id").select("doc_id", F.transform("parts", cut).alias("parts")).select("doc_id", F.inline("parts"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single = pc.is_null(batch.column("anchor"))
            whole = batch.filter(pc.invert(single))
            none = pa.nulls(len(whole), pa.int32())
            yield pa.RecordBatch.from_arrays([whole.column("anchor"), whole.column("doc_id"), whole.column("lo"), none, none, whole.column("text")], _DEALT)
            if len(whole) < len(batch):
                yield from _strings(batch.filter(single), length, nested)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in by_group(batches, "anchor"):
            bytes_ = pc.fill_null(pc.binary_length(group.column("text")), -1)
            single, runs = group.filter(pc.equal(bytes_, -1)), group.filter(pc.greater(bytes_, 0))
            yield from group.filter(pc.equal(bytes_, 0)).select(_SPAN).to_batches()
            if len(single) > 1:
                yield from single.select(_SPAN).to_batches()
            if len(runs) > 1:
                held.append(runs)
                size += runs.nbytes
            if size > _CHUNK:
                yield _spans(held, length, nested)
                held, size = [], 0
        if held:
            yield _spans(held, length, nested)

    span = f"doc_id {kind}, lo int, start int, end int"
    dealt = texts.mapInArrow(deal, f"anchor long, {span}, text binary")
    return found, kinds, dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, span)


def repeated_spans(docs: DataFrame, length: int = LENGTH, runs_in_task: int = RUNS_IN_TASK) -> DataFrame:
    """Byte spans (doc_id, start, end) that strings of `length` bytes found elsewhere too cover; spans may overlap.

    A string counts as found elsewhere at any other place of any text, the same text included. Ids must
    be distinct. Texts shorter than `length`, empty and null texts have no spans. Strings of an anchor
    with more than `runs_in_task` runs are dealt out singly; the spans cover the same bytes.
    """
    found, kinds, some = _compared(docs, length, False, runs_in_task)
    whole = found.join(kinds.where("held > 1").select("anchor", "run"), ["anchor", "run"])
    return whole.select("doc_id", F.col("lo").alias("start"), (F.col("hi") + length).alias("end")).unionByName(some.drop("lo"))


def repeat_groups(docs: DataFrame, length: int = LENGTH, runs_in_task: int = RUNS_IN_TASK) -> DataFrame:
    """Groups of repeated strings with all their occurrences: `repeat`, `doc_id`, `start`, `end`.

    `repeat` is a hash of the string, so equal strings have one group. Every string is as long as all its
    occurrences agree within the reach of one anchor; a longer passage comes as several strings that
    overlap, and together they cover what `repeated_spans` covers. Strings of crowded anchors have `length` bytes.
    """
    found, kinds, some = _compared(docs, length, True, runs_in_task)
    runs = found.join(kinds.select("anchor", "run", "held", "one"), ["anchor", "run"])
    string = lambda lo, hi: F.struct(lo.alias("start"), (hi + length).alias("end"))
    single = F.transform(F.sequence("lo", "hi"), lambda x: string(x, x))
    whole = runs.where("held > 1").select("doc_id", F.inline(F.when(F.col("all") > runs_in_task, single).otherwise(F.array(string(F.col("lo"), F.col("hi"))))))
    inner = some.select(F.struct("doc_id", "lo").alias("of"), (F.col("start") - F.col("lo")).alias("skip"), (F.col("end") - F.col("start")).alias("size"))
    held = runs.withColumn("of", F.struct("one.doc_id", "one.lo")).join(inner, "of").withColumn("start", F.col("lo") + F.col("skip"))
    spans = whole.unionByName(held.select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))).distinct()
    content = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("end") - F.col("start"))
    return spans.join(docs.select("doc_id", "text"), "doc_id").select(F.xxhash64(content).alias("repeat"), "doc_id", "start", "end")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept` (the bytes left) of every document.

    Every byte under a string of `length` bytes that is found elsewhere too is removed, all occurrences
    alike. What is left is binary, since a cut can fall inside a character.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                text, kept, at, number = text or b"", [], 0, 0
                for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                    if a > at or not number:
                        kept.append(text[at:a])
                        number += 1
                    at = max(at, b)
                kept.append(text[at:])
                left = b"".join(kept)
                out.append((len(text), len(text) - len(left), number, left))
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
