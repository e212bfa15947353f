"""CSV and plain-text sources and sinks for feeds that arrive as files.

Reads always declare the layout (no schema inference), so every column arrives as text and
the cleaning steps decide how to type it. Writes never overwrite: an existing target is an
error, which protects exports that downstream tools may be reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallypoint import schemas


# Stands for "no value" inside the CSV parser only: an unquoted empty field is parsed as this
# marker and read as NULL, while a quoted empty field ("") stays empty text.
_NULL_MARK = "\u0000"


def read_csv_headerless(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read header-less CSV files, naming the columns by position with the declared layout.

    An empty field is NULL; a quoted empty field (`""`) is empty text. Quoted texts may hold line ends, so
    each file is read by one task. A row with another number of fields than `columns` fails the job.
    """
    return (spark.read.schema(schemas.string_schema(columns)).option("mode", "FAILFAST").option("columnPruning", False)
            .option("multiLine", True).option("lineSep", "\n").option("nullValue", _NULL_MARK).option("emptyValue", "").option("escape", "\"").csv(path))


def parts_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool, pa.RecordBatch]]:
    """Rows of one file after the other, from batches whose last column names the file: name, whether they begin it, rows."""
    last = None
    for batch in batches:
        start = 0
        for end in pa.compute.run_end_encode(batch.column(batch.num_columns - 1)).run_ends.to_pylist() if batch.num_rows else ():
            name = batch.column(batch.num_columns - 1)[start].as_py()
            yield name, name != last, batch.slice(start, end - start)
            last, start = name, end


def read_csv_with_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files that start with a header line; every column is a string.

    Each file is bound by its own header, which must name exactly `columns`, in any order; any other
    header fails the job. Fields are read as in `read_csv_headerless`.
    """
    places = [f"_{i}" for i in range(len(columns))]

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order: list[int] = []
        for name, begins, rows in parts_of_files(batches):
            if begins:
                header = [rows.column(i)[0].as_py() for i in range(len(columns))]
                if sorted(header, key=str) != sorted(columns):
                    raise ValueError(f"{name} has the header {header}")
                order, rows = [header.index(c) for c in columns], rows.slice(1)
            yield pa.RecordBatch.from_arrays([rows.column(i) for i in order], columns)

    rows = read_csv_headerless(spark, path, places).select(*places, F.col("_metadata.file_path").alias("_file"))
    return rows.mapInArrow(bind, schemas.string_schema(columns))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line of the files at `path`: column `line`."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_skip_headers(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of many files, blank ones included, without the first line of each file: column `line`."""

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, begins, rows in parts_of_files(batches):
            yield rows.select(["line"]).slice(1 if begins and block.startswith("0 ") else 0)

    block = F.concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path")
    return spark.read.text(path).select(F.col("value").alias("line"), block.alias("_block")).mapInArrow(rest, "line string")


def _refuse_existing(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        raise FileExistsError(f"target {path} already exists")


def _writer(df: DataFrame):
    # Keep leading and trailing spaces of texts (the CSV writer trims them by default).
    return (df.write.mode("errorifexists").option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_csv_single(df: DataFrame, path: str) -> None:
    """Write `df` as one CSV file with a header; an existing target is an error.

    One file means one writer task for the last stage; use `write_csv_parts` for large
    exports. Texts holding commas or quotes are quoted so that they read back unchanged.
    """
    _refuse_existing(df.sparkSession, path)
    _writer(df.coalesce(1)).csv(path)


def write_csv_parts(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, each with its own header; an existing target is an error."""
    _refuse_existing(df.sparkSession, path)
    _writer(df).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header back into `schema`, binding columns by header name; texts may hold line ends."""
    df = read_csv_with_header(spark, path, [f.name for f in schema.fields])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
