"""Where jobs keep the tables they write, and how a written table becomes visible.

Jobs write derived tables under the shared folder the cluster names in `spark.checkpoint.dir`
(read from the session, never chosen here). Every run writes a fresh folder
`<target>/run=<stamp>-<id>`; Spark marks a finished write with `_SUCCESS`, and readers take the
newest finished run. A stopped run therefore never shows as complete, a rerun replaces the
visible output without appending to it, and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Feeds are packed tightly as Parquet: the rows of 8 MB take some 150 MB while they are sorted.
PART_BYTES = 8 << 20
# Up to so many partitions, tasks write rows straight to their partitions; with more they hold and sort all rows that they send.
UNSORTED_PARTS = 200


def shared_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def table_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: the shared checkpoint folder, else the session's warehouse.

    On a cluster a warehouse on the local disk is refused: each machine would write to its own.
    """
    root = shared_root(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def fresh_path(target: str) -> str:
    """A new, unused run folder name under `target`."""
    return f"{target.rstrip('/')}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Time of the last change and size in bytes of a table's folder or file."""
    hpath, fs = _fs(spark, path)
    return fs.getFileStatus(hpath).getModificationTime(), fs.getContentSummary(hpath).getLength()


def shuffle_parts(spark: SparkSession, feed_bytes: int) -> int | None:
    """How many partitions to deal whole feeds of `feed_bytes` (as Parquet) into, so that each is sorted in memory.

    None for feeds that the cluster's own settings divide well: those below one such partition for each core.
    """
    parts = feed_bytes // PART_BYTES
    return parts if parts > spark.sparkContext.defaultParallelism else None


def merge_parts(spark: SparkSession, table_bytes: int) -> int | None:
    """Like `shuffle_parts`, but partitions grow to four times the usual size before there are more than `UNSORTED_PARTS`."""
    parts = shuffle_parts(spark, table_bytes)
    return parts and max(min(parts, UNSORTED_PARTS), parts // 4)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path`."""
    hpath, fs = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Path of the newest finished run under `target`, or None."""
    hpath, fs = _fs(spark, target)
    if not fs.exists(hpath):
        return None
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                runs.append(status.getPath().toString())
    return max(runs) if runs else None


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as Parquet into a fresh run folder under `target` and return its path."""
    path = fresh_path(target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """Read the newest finished run under `target`."""
    path = latest_run(spark, target)
    if path is None:
        raise FileNotFoundError(f"no finished run under {target}")
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet and return a DataFrame that reads it back.

    The data goes to a fresh folder under the table root (the cluster's shared checkpoint
    folder when the session names one). Iterative jobs call this every round, so their plans
    and their recovery lineage stay short however many rounds they run; a lost executor
    re-reads the written files instead of recomputing earlier rounds.
    """
    spark = df.sparkSession
    return spark.read.parquet(publish(df, f"{table_root(spark)}/rallypoint/iterations"))


def write_batch(df: DataFrame, target: str, batch_id: int) -> str:
    """Write one micro-batch's rows as a new attempt folder `batch=<id>/attempt=<stamp>`.

    A replayed batch (after a restart) writes another attempt of the same batch id; readers
    take one finished attempt per batch, so replays never duplicate rows and nothing is
    deleted.
    """
    path = f"{target.rstrip('/')}/batch={batch_id:012d}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    """All committed micro-batches under `target`: the newest finished attempt of each batch."""
    hpath, fs = _fs(spark, target)
    paths = []
    if fs.exists(hpath):
        Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for batch in fs.listStatus(hpath):
            if not (batch.isDirectory() and batch.getPath().getName().startswith("batch=")):
                continue
            done = [a.getPath().toString() for a in fs.listStatus(batch.getPath())
                    if a.isDirectory() and a.getPath().getName().startswith("attempt=")
                    and fs.exists(Path(a.getPath(), "_SUCCESS"))]
            if done:
                paths.append(max(done))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
