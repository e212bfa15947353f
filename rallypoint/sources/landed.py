"""Parse landed bio CSV text lines into feed rows, quarantining lines that do not parse.

Files land as raw lines (`path, line_no, line`). Each line is normalised (a leading
byte-order mark and one trailing carriage return removed); line 1 of each file is its header,
and a later line equal to its file's header, or an empty line, is skipped. Every other line is
split on commas outside double quotes; enclosing quotes are removed and empty fields become
NULL. A line with balanced quotes and exactly the layout's number of fields becomes a row;
every other line goes to quarantine with the number of fields found (NULL when the quotes do
not balance). Rows and quarantine together hold every non-skipped line exactly once.

Everything is a narrow per-line expression except the header test. A line can only repeat
its file's header if its text equals *some* header text, and distinct header texts are few, so
lines are first matched against the distinct header texts (adaptive execution broadcasts that
tiny side once it has measured it) and only those candidates are checked against their own
file's header. The bulk of the lines is never shuffled by file, so one huge file does not
become one huge task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint import schemas
from rallypoint.sources.csv import parts_of_files

BOM = "﻿"
# A field with the comma before it: plain characters and whole quoted parts, never given back.
_FIELD = ',((?:[^",]++|"[^"]*+")*+)'


def normalized_line(line: Column) -> Column:
    """The line without a leading byte-order mark and without one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), r"\r\z", "")


def quotes_balanced(text: Column) -> Column:
    """True when the text holds an even number of double quotes."""
    return ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2) == 0


def split_fields(text: Column) -> Column:
    """Fields of a CSV line with balanced quotes (commas inside them do not split), quotes removed, '' as NULL."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    unquoted = F.transform(parts, lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))
    return F.transform(unquoted, lambda f: F.when(f != "", f))


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Tag every landed line: `path, line_no, line, text, kind` with kind 'skip' or 'data'.

    'skip' marks line 1 of a file, later copies of that file's header, and empty lines.
    `headers` (`path, _header`) supplies headers of files whose line 1 is not among `lines`,
    as when lines arrive in several batches; by default the headers come from `lines`.
    """
    df = lines.select("path", "line_no", "line", normalized_line(F.col("line")).alias("text"))
    if headers is None:
        headers = df.filter(F.col("line_no") == 1).select("path", F.col("text").alias("_header"))
    header_texts = headers.select(F.col("_header").alias("_htext")).distinct()
    later = df.filter(F.col("line_no") > 1)
    maybe = later.join(header_texts, later["text"] == header_texts["_htext"], "left")
    plain = maybe.filter(F.col("_htext").isNull()).drop("_htext")
    candidates = maybe.filter(F.col("_htext").isNotNull()).drop("_htext")
    repeated = candidates.join(headers, (candidates["path"] == headers["path"]) &
                               (candidates["text"] == headers["_header"]), "left_semi")
    not_repeated = candidates.join(headers, (candidates["path"] == headers["path"]) &
                                   (candidates["text"] == headers["_header"]), "left_anti")
    data = plain.unionByName(not_repeated)
    kind = F.when(F.col("text") == "", F.lit("skip")).otherwise(F.lit("data"))
    return (data.withColumn("kind", kind)
            .unionByName(repeated.withColumn("kind", F.lit("skip")))
            .unionByName(df.filter(F.col("line_no") == 1).withColumn("kind", F.lit("skip"))))


def _parsed(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    data = classify_lines(lines, headers).filter(F.col("kind") == "data")
    return data.select("path", "line_no", "line", quotes_balanced(F.col("text")).alias("_balanced"),
                       split_fields(F.col("text")).alias("_fields"))


def parse_bio_lines(lines: DataFrame, columns: list[str] = schemas.BIO_COLUMNS,
                    headers: DataFrame | None = None) -> DataFrame:
    """Rows of the bio feed layout from the landed lines that parse: `path, line_no` and the fields."""
    parsed = _parsed(lines, headers).filter(F.col("_balanced") & (F.size("_fields") == len(columns)))
    return parsed.select("path", "line_no", *[F.col("_fields")[i].alias(c) for i, c in enumerate(columns)])


def quarantine_bio_lines(lines: DataFrame, columns: list[str] = schemas.BIO_COLUMNS,
                         headers: DataFrame | None = None) -> DataFrame:
    """Landed data lines that do not parse: `path, line_no, line, n_fields` (NULL for unbalanced quotes)."""
    parsed = _parsed(lines, headers).filter(~(F.col("_balanced") & (F.size("_fields") == len(columns))))
    return parsed.select("path", "line_no", "line",
                         F.when(F.col("_balanced"), F.size("_fields")).cast("int").alias("n_fields"))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed text files, each in a folder `path=<its path>`: `path, line, is_first`.

    Only a line feed ends a line. Files are split between tasks; `is_first` marks the first line of each.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, begins, rows in parts_of_files(batches):
            first = np.zeros(rows.num_rows, bool)
            first[0] = begins and block.startswith("0 ")
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(first)], ["path", "line", "is_first"])

    lines = spark.read.schema("value string, path string").option("lineSep", "\n").text(folder)
    return lines.select("path", "value", F.concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path").alias("_block")).mapInArrow(mark, "path string, line string, is_first boolean")


def check_files(lines: DataFrame, columns: list[str] = schemas.BIO_COLUMNS) -> DataFrame:
    """Per landed file, whether its header is as declared, and how many lines are blank, header copies, bad and data.

    `lines` has `path, line, is_first`. `distinct_data_lines` counts different texts. Equal lines of a file are
    counted together before they meet their header.
    """
    texts = lines.withColumn("text", normalized_line(F.col("line"))).groupBy("path", "is_first", "text").agg(F.count("*").alias("n"))
    headers = texts.where("is_first").select("path", F.col("text").alias("header"))
    fits = quotes_balanced(F.col("text")) & (F.size(split_fields(F.col("text"))) == len(columns))
    kind = F.when(F.col("text") == "", "blank").when(F.col("text") == F.col("header"), "copy").when(fits, "data").otherwise("bad")
    rows = texts.join(headers, "path").withColumn("kind", F.when(F.col("is_first"), "header").otherwise(kind))
    number = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0))
    return rows.groupBy("path").agg(
        F.bool_or(F.col("header") == ",".join(columns)).alias("header_ok"), F.sum("n").alias("lines"), number("blank").alias("blank_lines"), number("copy").alias("header_copies"),
        number("bad").alias("bad_lines"), number("data").alias("data_lines"), F.count_if(F.col("kind") == "data").alias("distinct_data_lines"))
