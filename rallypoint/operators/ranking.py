"""Number rows within groups in a total order without sorting any group in one task.

`row_number()` over a window partitioned by a few coarse groups (say two age cohorts) sends
each group to a single task. `positions` instead range-partitions the rows on
(group, order) into many slices, numbers rows inside each slice, and adds to each slice the
number of rows of the same group in earlier slices:

1. range-partition on the group and sort keys; tag every row with its slice and its
   position inside the slice (a window per slice, so no task holds more than one slice);
2. write that once, so both uses below see the same slices even if a task is retried or
   adaptive execution re-plans a shuffle;
3. count rows per (slice, group). Each slice holds a contiguous key range, so there are at
   most slices + groups such pairs: that table is small and bounded by the slice count, and
   is broadcast;
4. a running sum over it per group gives each slice's offset; position = offset + position
   in slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint import storage


def positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position",
              slices: int | None = None, kind: str = "int") -> DataFrame:
    """`df` with `name` = 1, 2, ... within each group of `group_cols`, following `order`.

    `order` must be a total order within a group (end it with a unique key) for the numbers
    to be reproducible. `slices` defaults to the session's shuffle partition count; `kind` is the type
    of the numbers.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + order
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    tagged = storage.cut_lineage(sliced.withColumn("_in_slice", F.row_number().over(in_slice)))
    counts = tagged.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys_out = ["_slice", *group_cols]
    offsets = counts.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(keys_out)],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    cond = F.lit(True)
    for i, c in enumerate(keys_out):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o{i}"))
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_in_slice")).cast(kind).alias(name))
