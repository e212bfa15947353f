"""Readers and writers: the raw feeds as Parquet or CSV, landed text lines, and CSV exports."""

from rallypoint.sources.csv import (
    read_csv_headerless,
    read_csv_with_header,
    read_lines,
    read_lines_skip_headers,
    read_typed_csv,
    write_csv_parts,
    write_csv_single,
)
from rallypoint.sources.feeds import read_feed, read_raw_bio, read_raw_scores, read_raw_stats

__all__ = [
    "read_csv_headerless",
    "read_csv_with_header",
    "read_feed",
    "read_lines",
    "read_lines_skip_headers",
    "read_raw_bio",
    "read_raw_scores",
    "read_raw_stats",
    "read_typed_csv",
    "write_csv_parts",
    "write_csv_single",
]
