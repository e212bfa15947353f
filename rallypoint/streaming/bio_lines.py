"""Parse landed bio lines continuously, with the batch parser's rules and exactly-once output.

A file's lines may arrive over several micro-batches, and a line can only be recognised as a
repeated header once its file's header is known. Each micro-batch therefore first records the
headers it carries (line 1 of each file) in a small header table, then classifies its lines
against every header recorded so far, using the batch parser. Rows, quarantined lines and
headers are written per batch id (`storage.write_batch`), so a replayed batch replaces its own
earlier attempt for readers instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallypoint import schemas, storage
from rallypoint.sources import landed

LINES_SCHEMA = "path string, line_no bigint, line string"
HEADERS_SCHEMA = "path string, _header string"
ROWS_SCHEMA = "path string, line_no bigint, " + ", ".join(f"`{c}` string" for c in schemas.BIO_COLUMNS)
QUARANTINE_SCHEMA = "path string, line_no bigint, line string, n_fields int"


def _targets(out: str) -> dict[str, str]:
    return {k: f"{out.rstrip('/')}/{k}" for k in ("rows", "quarantine", "headers")}


def process_batch(lines: DataFrame, batch_id: int, out: str) -> None:
    """Parse one micro-batch of landed lines and write its rows, quarantine and headers."""
    spark = lines.sparkSession
    t = _targets(out)
    new_headers = lines.filter(F.col("line_no") == 1).select(
        "path", landed.normalized_line(F.col("line")).alias("_header"))
    storage.write_batch(new_headers, t["headers"], batch_id)
    headers = storage.read_batches(spark, t["headers"], HEADERS_SCHEMA)
    storage.write_batch(landed.parse_bio_lines(lines, headers=headers), t["rows"], batch_id)
    storage.write_batch(landed.quarantine_bio_lines(lines, headers=headers), t["quarantine"], batch_id)


def start(spark: SparkSession, landing: str, out: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start parsing Parquet files of landed lines (`path, line_no, line`) under `landing`."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def parsed_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every committed parsed row so far."""
    return storage.read_batches(spark, _targets(out)["rows"], ROWS_SCHEMA)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Every committed quarantined line so far."""
    return storage.read_batches(spark, _targets(out)["quarantine"], QUARANTINE_SCHEMA)
