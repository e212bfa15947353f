"""Ranked lexical search over whole texts: MaxScore with joint bounds of term pairs.

The index has one row for each segment, some megabytes of neighbouring texts. It holds the segment's terms
in the order of their hashes, the documents and impacts of each term, and the largest impact of each. For
the terms that most documents of the segment hold, it also stores what pairs of them reach together: the
largest impact of one term over the documents that hold the other, zero where no document holds both.

A search keeps the best documents of every query and the score that a new one has to reach. In each segment
it bounds what a document with a given term can score: the term's own largest impact, and for every other
term of the query the joint bound where there is one. Terms below the score to reach are dropped with all their
documents. Of the others, the weakest are only looked up for documents that a stronger term has brought in
and that can still reach the score. So most postings are never touched, and the result is exact.

The impact of a term in a document is tf * 10^9 div (1000 * tf + 20 * m), where m grows with the
document's length from 50 to 100 and more; a query weighs it by the term's rarity. All scores are integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.llm.textblocks import Block, blocks, run_hashes, runs

OFTEN = 128
QUERY_BYTES = 4_000_000
_ARRAYS = ["terms", "ends", "top", "docs", "impacts", "often", "joint"]
_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Index:
    """Written segments, the number of documents with terms, and the number of all terms."""

    segments: DataFrame
    documents: int
    terms: int


def _starts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of a block and which of them are terms."""
    inside = _TERM[block.data]
    starts = runs(inside, block.offsets)
    return starts, inside[starts] if len(starts) else np.zeros(0, bool)


def _postings(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term hashes with their documents and occurrences, by term and document, and the terms of every document."""
    starts, kept = _starts(block)
    hashes, starts = run_hashes(block.data, starts, lower=True)[kept], starts[kept]
    length = np.diff(np.searchsorted(starts, block.offsets))
    doc = np.repeat(np.arange(len(block)), length)
    order = np.argsort(hashes, kind="stable")
    hashes, doc = hashes[order], doc[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, np.int64)
    return hashes[first], doc[first], np.diff(np.append(first, len(doc))), length


def _joint(ends: np.ndarray, doc: np.ndarray, impact: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most held terms, and a square table: the largest impact of each over the documents of each other."""
    often = np.sort(np.argsort(-np.diff(ends), kind="stable")[:OFTEN])
    table = np.zeros((number, len(often)), np.uint32)
    for i, t in enumerate(often):
        table[doc[ends[t] : ends[t + 1]], i] = impact[ends[t] : ends[t + 1]]
    joint = [table[doc[ends[t] : ends[t + 1]]].max(axis=0) for t in often]
    return often, np.stack(joint) if joint else np.zeros((0, 0), np.uint32)


def build(docs: DataFrame) -> Index:
    """Index all rows of `docs` by `text`; texts without terms, null ones too, are never found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, kept = _starts(block)
                length = np.diff(np.searchsorted(starts[kept], block.offsets))
                total += (np.count_nonzero(length), length.sum())
        yield pa.RecordBatch.from_arrays([pa.array([n]) for n in total], ["documents", "terms"])

    counted = docs.select("text").mapInArrow(count, "documents long, terms long").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("documents", "terms")])
    documents, terms = counted.first()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                held, doc, tf, length = _postings(block)
                if not len(held):
                    continue
                first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
                ends = np.append(first, len(held))
                m = 50 + 50 * length * documents // terms
                impact = 10**9 * tf // (1000 * tf + 20 * m[doc])
                often, joint = _joint(ends, doc, impact, len(block))
                parts = (held[first], *[p.astype(np.uint32) for p in (ends, np.maximum.reduceat(impact, first), doc, impact, often, joint)])
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *[pa.array([p.tobytes()], pa.binary()) for p in parts]], names)

    names = ["ids", *_ARRAYS]
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(segments, f"ids array<{kind}>, " + ", ".join(f"{n} binary" for n in names[1:]))
    return Index(storage.cut_lineage(found), documents, terms)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """(item_id, distinct term hashes) of the queries, in blocks of bounded text size."""
    held, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        text = (row.text or "").encode()
        block = Block(0, 1, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        held.append((row.item_id, np.unique(_postings(block)[0])))
        size += len(text)
        if size >= QUERY_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _holders(index: Index, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each term of a sorted vocabulary occurs."""
    of_tasks = index.segments.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(of_tasks.value), np.int64)
        for batch in batches:
            for terms, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
                terms, ends = np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(ends.as_buffer(), np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(terms, of_tasks.value), len(terms) - 1)
                total += np.where(terms[at] == of_tasks.value, ends[at + 1] - ends[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "held"])

    rows = index.segments.select("terms", "ends").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(len(vocabulary), np.int64)
    held[rows.column("term").to_numpy()] = rows.column("held").to_numpy()
    return held


@dataclass
class Segment:
    """One row of the index as arrays."""

    terms: np.ndarray
    ends: np.ndarray
    top: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    often: np.ndarray
    joint: np.ndarray
    number: int

    @classmethod
    def read(cls, row: dict, number: int) -> Segment:
        found = {n: np.frombuffer(row[n].as_buffer(), np.uint64 if n == "terms" else np.uint32) for n in _ARRAYS}
        found |= {n: found[n].astype(np.int64) for n in ("ends", "often")}
        return cls(**found | {"joint": found["joint"].reshape(len(found["often"]), -1)}, number=number)

    def best(self, query: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that score `least` (1 or more) or better for a query, the `k` best and their equals."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        here = (self.terms[at] == query) & (weights > 0)
        at, weights = at[here], weights[here]
        if not len(at):
            return nothing
        lists = [slice(self.ends[t], self.ends[t + 1]) for t in at]
        top = weights * self.top[at]
        # bound[i, j]: the most that term j adds to a document that holds term i.
        bound = np.repeat(top[None], len(at), axis=0)
        place = np.minimum(np.searchsorted(self.often, at), len(self.often) - 1)
        paired = np.flatnonzero(self.often[place] == at)
        bound[np.ix_(paired, paired)] = self.joint[np.ix_(place[paired], place[paired])] * weights[paired]

        alive = np.flatnonzero(bound.sum(axis=1) >= least)
        alive = alive[np.argsort(top[alive], kind="stable")]
        while len(alive):
            reach = bound[np.ix_(alive, alive)].sum(axis=1) >= least
            if reach.all():
                break
            alive = alive[reach]
        weak = int(np.searchsorted(np.cumsum(top[alive]), least))
        weak, strong = alive[:weak], alive[weak:]
        if not len(strong):
            return nothing
        score, more = np.zeros(self.number, np.int64), np.full(self.number, top[weak].sum())
        for t in strong:
            holders = self.docs[lists[t]]
            score[holders] += weights[t] * self.impacts[lists[t]]
            if len(weak):
                more[holders] = np.minimum(more[holders], bound[t, weak].sum())
        found = np.flatnonzero((score > 0) & (score + more >= least))
        for t in weak:
            holders = self.docs[lists[t]]
            near = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
            score[found] += np.where(holders[near] == found, weights[t] * self.impacts[lists[t]][near], 0)
        found = found[score[found] >= least]
        if len(found) > k:
            found = found[score[found] >= np.partition(score[found], -k)[-k]]
        return found, score[found]


def _ranked(rows: DataFrame, within: list[str], k: int) -> DataFrame:
    """The `k` best rows of every group, numbered from 1."""
    order = Window.partitionBy(*within).orderBy(F.desc("score"), "doc_id", "copy")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: Index, queries: DataFrame, k: int = 50) -> DataFrame:
    """The `k` best documents of every query: `item_id`, `rank`, `doc_id` and `score`.

    `queries` has `item_id` and `text`; equal rows count once. A term counts once in a query. Scores are above 0
    and equal ones are ranked by `doc_id`, null first; rows that share an id are separate documents. Queries
    without terms, and any query on an empty index, find nothing.
    """
    spark = queries.sparkSession
    item, doc = queries.schema["item_id"].dataType.simpleString(), index.segments.schema["ids"].dataType.elementType.simpleString()
    every = spark.createDataFrame([], f"item_id {item}, query int, doc_id {doc}, copy int, score long")
    number = 0
    for asked in _query_blocks(queries) if index.documents else ():
        vocabulary = np.unique(np.concatenate([terms for _, terms in asked]))
        rarity = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * int(n) + 1))) for n in _holders(index, vocabulary)], np.int64)
        block = spark.sparkContext.broadcast([(number + i, terms, rarity[np.searchsorted(vocabulary, terms)]) for i, (_, terms) in enumerate(asked)])
        found = index.segments.mapInArrow(lambda batches, block=block: _search_all(batches, block.value, k), f"query int, doc_id {doc}, copy int, score long")
        names = spark.createDataFrame([(number + i, name) for i, (name, _) in enumerate(asked)], f"query int, item_id {item}")
        # A block of queries has a bounded size, so its names do too.
        every = every.unionByName(found.join(F.broadcast(names), "query"))
        number += len(asked)
    # Two steps, so that no task has to rank what all tasks found for a query.
    some = _ranked(every.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["query", "part"], k)
    return _ranked(some.drop("rank", "part"), ["query"], k).select("item_id", "rank", "doc_id", "score")


def _search_all(batches: Iterator[pa.RecordBatch], asked: list[tuple[int, np.ndarray, np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of all segments of a task for every query (number, terms, weights)."""
    best: list[list[tuple]] = [[] for _ in asked]
    kind = None
    for batch in batches:
        for r in range(batch.num_rows):
            ids = batch.column("ids")[r].values
            kind, segment = ids.type, Segment.read({n: batch.column(n)[r] for n in _ARRAYS}, len(ids))
            for q, (_, terms, weights) in enumerate(asked):
                least = -best[q][-1][0] if len(best[q]) == k else 1
                places, scores = segment.best(terms, weights, least, k)
                if len(places):
                    docs = ids.take(pa.array(places)).to_pylist()
                    new = [(-s, i is not None, 0 if i is None else i, n) for n, (s, i) in enumerate(zip(scores.tolist(), docs, strict=True))]
                    best[q] = heapq.nsmallest(k, best[q] + new)
    rows = [(query, doc if known else None, n, -score) for (query, _, _), found in zip(asked, best, strict=True) for n, (score, known, doc, _) in enumerate(found)]
    if rows:
        query, ids, copies, scores = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, kind), pa.array(copies, pa.int32()), pa.array(scores, pa.int64())],
                                         ["query", "doc_id", "copy", "score"])
