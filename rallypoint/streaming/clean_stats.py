"""Clean the stats feed continuously as files land.

The cleaning is a pure per-row transformation (filters and projections), so the batch plan
`rallypoint.plans.build.clean_stats` applies unchanged to a streaming DataFrame. Output goes
to Spark's file sink, whose commit log makes every micro-batch land exactly once, also after
a stop and restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rallypoint import schemas
from rallypoint.plans import build


def start(spark: SparkSession, landing: str, sink: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files landing under `landing` (any folder depth).

    With `available_now`, the query processes every landed file (in batches of
    `max_files_per_trigger` files) and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(schemas.STATS_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = build.clean_stats(reader.parquet(landing))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)
