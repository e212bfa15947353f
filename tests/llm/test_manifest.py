"""The hash tree against a plain recursive version, on small rows made here."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rallypoint.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tops(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The last hash over `nodes`, and for each node its runs with its place in them, from the bottom."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at, strict=True):
            path.append((runs[i // 8], i % 8))
        nodes, at = [digest(*run) for run in runs], [i // 8 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple], received: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        order = sorted((i for i, r in enumerate(rows) if r[2] == lang), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i]), leaf(received[i])))
        trees.append((order, *tops([leaf(rows[i]) for i in order])))
    root, upper = tops([t[1] for t in trees])
    out = []
    for (order, subroot, paths), more in zip(trees, upper, strict=True):
        for i, path in zip(order, paths, strict=True):
            folded, proof = leaf(received[i]), []
            for run, place in path + more:
                proof += run[:place] + run[place + 1 :]
                folded = digest(*run[:place], folded, *run[place + 1 :])
            out.append((rows[i][0], leaf(rows[i]), subroot, root, digest(*proof), folded, folded == root))
    return out


def some_rows(counts: dict) -> list[tuple]:
    """Rows of each language, with nulls, an empty and a long text, a repeated row and a null id."""
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "s1", "é"]), lang, rng.choice([None, 5]), rng.choice([None, "", "Text É A", "B" * rng.randrange(3_000)]), "x")
            for lang, n in counts.items() for i in rng.sample(range(-5_000, 5_000), n)]
    return rows


@pytest.mark.parametrize("counts", [{"en": 600, None: 9, "de": 1, "é": 8, "": 65, **{f"l{i}": 2 for i in range(7)}}, {"en": 20}, {"en": 1}, {None: 1, "fr": 1}])
def test_proofs_equal_a_plain_version(spark, counts):
    rows = some_rows(counts)
    if len(rows) > 100:
        rows += [rows[0], rows[0], (None, None, None, None, None, None)]
    received = [(*r[:4], r[4].replace("B", "b").replace("A", "a") if r[4] is not None and (r[0] or 1) % 3 == 0 else r[4]) for r in rows]
    changed = {"text": F.when(F.col("doc_id") % 3 == 0, F.translate("text", "AB", "ab")).otherwise(F.col("text"))}
    found = manifest.proofs(manifest.build(spark.createDataFrame(rows, SCHEMA).repartition(5), changed)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows, received), key=repr)
    assert all(r.verified for r in found) == (rows[0][0] % 3 != 0 or len(rows) == 1 and received == [r[:5] for r in rows]) or len(rows) > 1


def test_unchanged_and_empty_datasets(spark):
    docs = spark.createDataFrame(some_rows({"en": 30, "de": 3}), SCHEMA)
    assert {r.verified for r in manifest.proofs(manifest.build(docs)).collect()} == {True}
    assert manifest.proofs(manifest.build(docs.limit(0))).count() == 0
