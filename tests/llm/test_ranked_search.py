"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rallypoint.llm import ranked_search, textblocks

SCHEMA = "doc_id long, text string, item_id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    number, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(queries):
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * number // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows() -> tuple[list, list]:
    """Texts of words from very common to rare, with nulls, blank, repeated and very long ones, and queries of such words."""
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ["the", "De", "é", "x1", "ñandú", "q"] for b in ["", "s", "9", "ß", "É", "ing", "ed", "or"]]
    text = lambda n: rng.choice([" ", ", ", "-", "\n"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " .,!\n"), (603, text(20_000)), (7, docs[7][1]), (7, docs[7][1]), (None, docs[3][1]), (-5, docs[3][1])]
    queries = [(f"q{i}", text(rng.randint(1, 30))) for i in range(25)]
    return docs, [*queries, queries[0], ("q0", "the other text of q0"), (None, "Thes ñandú9"), ("none", None), ("signs", "?!"), ("unknown", "nowhere")]


@pytest.mark.parametrize("segment", [textblocks.BLOCK_BYTES, 3_000])
def test_search_equals_scoring_every_document(spark, rows, segment, monkeypatch):
    docs, queries = rows
    monkeypatch.setattr(ranked_search, "OFTEN", 12)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1_000)
    monkeypatch.setattr(ranked_search, "blocks", lambda column: textblocks.blocks(column, segment))
    index = ranked_search.build(spark.createDataFrame([(i, t, "another column") for i, t in docs], SCHEMA).repartition(3))
    found = ranked_search.search(index, spark.createDataFrame(queries, "item_id string, text string"), k=5).collect()
    assert sorted(map(tuple, found), key=repr) == expected(docs, queries, 5)


def test_bounds_skip_terms_that_never_meet():
    """Two common terms with no document in common can't reach a score that takes both."""
    import numpy as np

    docs, impacts = np.arange(100, dtype=np.uint32), np.full(100, 10, np.uint32)
    often, joint = ranked_search._joint(np.array([0, 50, 100]), docs, impacts, 100)
    segment = ranked_search.Segment(np.array([1, 2], np.uint64), np.array([0, 50, 100]), np.array([10, 10], np.uint32), docs, None, often, joint, 100)
    places, _ = segment.best(np.array([1, 2], np.uint64), np.array([1, 1]), 11, 5)
    assert joint.tolist() == [[10, 0], [0, 10]] and not len(places)


def test_empty_tables(spark):
    nothing, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "some words", "a")], SCHEMA)
    assert ranked_search.search(ranked_search.build(nothing), one).count() == 0
    assert ranked_search.search(ranked_search.build(one), nothing).count() == 0
    assert [tuple(r) for r in ranked_search.search(ranked_search.build(one), one).select("item_id", "rank", "doc_id").collect()] in ([("a", 1, 1)], [])
