"""From raw documents to token ids: five stages, each working on all that the one before it kept.

Every stage takes the session, its documents and the folder of the source tables, and returns a
DataFrame; `run` writes each result as Parquet and reads it again for the next stage. All stages but
the last return the columns of their documents. Rows with null texts pass where a stage has nothing
against them; extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.llm import decontaminate, ngram_join, pieces, quality_model, queries, secret_scan


def _free(docs: DataFrame, name: str) -> str:
    """`name`, or the first of `name_0`, `name_1`, ... that is no column of `docs`."""
    taken = {c.lower() for c in docs.columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(len(taken)))) if n not in taken)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; it learns from the table of labels."""
    model = quality_model.learn(docs, queries.read(spark, tables_dir, "labels"))
    name = _free(docs, "score")
    return quality_model.score(docs, model, name).where(F.col(name) >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    others = ngram_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold half or more of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, queries.read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace live-looking secrets in the texts; `n_chars`, where there is such a column, follows the new text."""
    found_in, found_spans = _free(docs, "found_in"), _free(docs, "found_spans")
    found = secret_scan.find_secrets(docs).where(F.exists("spans", lambda x: x["live"])).select(F.col("doc_id").alias(found_in), F.col("spans").alias(found_spans))
    rows = docs.join(found.hint("merge"), F.col("doc_id") == F.col(found_in), "left")
    hit = F.col(found_in).isNotNull()
    changed = {"text": F.when(hit, secret_scan.redacted(F.col("text"), F.col(found_spans))).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(hit, F.length(changed["text"])).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(changed[c].alias(c) if c in changed else docs[c] for c in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return pieces.encode(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in `tables_dir`."""
    docs = queries.read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = storage.cut_lineage(stage(spark, docs, tables_dir))
    return docs
