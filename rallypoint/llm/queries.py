"""Jobs over a folder of tables: each applies one operator to the whole of its table.

Every function takes the session and the folder that holds `documents.parquet` and the other tables,
and returns one row per document, page or finding as its operator defines it.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint.llm import decontaminate, html_text, language, likelihood_rules, manifest, ngram_join, pieces, quality_model, ranked_search, repeats, secret_scan, toxicity


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A file of the tokenizer folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; trees learn from all folds but the first of five."""
    docs = read(spark, tables_dir, "documents")
    trees = language.learn(docs, _fold(5) != 0)
    return language.identify(docs, trees).select("doc_id", F.coalesce(_fold(5) == 0, F.lit(True)).alias("held_out"), "lang_pred", "score")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = pieces.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file(), with_decoded=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rule counts and verdict of every document; documents labelled good are the trusted target."""
    trusted = read(spark, tables_dir, "labels").where("quality = 1")
    return likelihood_rules.quality_rules(read(spark, tables_dir, "documents"), trusted)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the classifier learns from two of three folds of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model.learn(docs, read(spark, tables_dir, "labels").where(_fold(3) != 1))
    return quality_model.score(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item, with the item and the matching passages."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret findings of every document: counts by kind, a digest of the pattern findings, and all spans."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(F.encode(secret_scan.joined(F.filter("spans", lambda x: x["kind"] < 3)), "UTF-8"), 256).alias("base_sha256"),
                        secret_scan.joined(F.col("spans")).alias("spans"),
                        secret_scan.joined(F.filter("spans", lambda x: x["live"])).alias("live_spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of nine tenths of shared three-word shingles."""
    return ngram_join.near_duplicates(read(spark, tables_dir, "documents"), size=3, similarity=0.9)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = read(spark, tables_dir, "pages")
    return html_text.extract(pages, html_text.learn(pages)).withColumn("n_chars", F.length("text").cast("long"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.remove_repeats(read(spark, tables_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which the texts of a third have lost their capitals."""
    docs = read(spark, tables_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = {"text": F.when(_fold(3) == 0, small).otherwise(F.col("text"))}
    return manifest.proofs(manifest.build(docs, received))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; the classifier learns from three of four folds of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read(spark, tables_dir, "labels").where(_fold(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return ranked_search.search(ranked_search.build(read(spark, tables_dir, "documents")), read(spark, tables_dir, "benchmark"))
