"""Export the matches table as delimited text for downstream tools, and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rallypoint.sources.csv import read_typed_csv, write_csv_parts, write_csv_single


def export_matches(matches: DataFrame, target: str, one_file: bool = True) -> DataFrame:
    """Write `matches` as CSV with one header line (one file, or one per partition) and return
    the written text read back by its header with the table's own types.

    The target must not exist: an export that downstream tools may be reading is never
    overwritten.
    """
    schema: T.StructType = matches.schema
    if one_file:
        write_csv_single(matches, target)
    else:
        write_csv_parts(matches, target)
    return read_typed_csv(matches.sparkSession, target, schema)
