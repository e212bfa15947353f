"""Every stage of the pipeline on small made-up documents with nulls, copies and columns whose names clash."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, found_in long, found_spans string"
# A made-up credential.
KEY = "password = hunter2hunter2Q9"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ru", "te", "sa", "no"]) for _ in range(3))
    prose = lambda: " ".join(word() for _ in range(rng.randint(60, 120))) + "."
    texts = [prose() for _ in range(60)] + ["$$ %% ## || " * 40 for _ in range(30)]
    item = prose()
    texts += [texts[0], texts[0] + " indeed", f"{prose()} {item}", f"{prose()} {KEY} {prose()}", None, "", texts[3]]
    rows = [(i, t, "en", f"s{i % 9}", len(t or ""), "x", i, "y") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 90, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: r for i, *r in rows}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage(spark, tables, name):
    folder, rows = tables
    docs, stage = spark.read.parquet(f"{folder}/documents.parquet"), dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, folder)
    found = {r.doc_id: r for r in out.collect()}
    assert out.columns[: len(docs.columns)] == docs.columns
    assert all(found[i].found_in == i and found[i].score == "x" for i in found)
    changed = {i for i in found if found[i].text != rows[i][0]}
    gone = set(rows) - set(found)
    if name == "quality classifier":
        assert set(range(60, 90)) <= gone and not gone & set(range(60))
    elif name == "near duplicates":
        assert gone == {90, 91, 96, *range(61, 90)}
    elif name == "benchmark decontamination":
        assert gone == {92}
    elif name == "secret scan":
        assert not gone and changed == {93} and KEY[-15:] not in found[93].text and found[93].n_chars == len(found[93].text)
    else:
        assert not gone and out.columns[len(docs.columns) :] and not changed
    assert changed <= {93}
    assert stage(spark, docs.limit(0), folder).count() == 0
    assert stage(spark, docs.drop("n_chars"), folder).count() == len(found)


def test_run_chains_the_stages(spark, tables):
    found = {r.doc_id for r in corpus_pipeline.run(spark, tables[0]).collect()}
    assert not found & {90, 91, 92, 96, *range(60, 90)} and set(range(60)) <= found
