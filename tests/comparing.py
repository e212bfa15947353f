"""Where the test tables lie, DuckDB views over them, and comparison of results."""

from __future__ import annotations

import math
import os

import duckdb

FEED_TABLES = ["match_stats", "match_scores", "match_bio", "bio_lines"]


def data_dir(scale: str) -> str:
    """Folder of the feed tables at `scale` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    d = data_dir(scale)
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_equal(spark_rows, duck_rows, columns=None):
    """Order-insensitive multiset equality with floats rounded to 6 places."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    return a == b


def assert_same(df, sql: str, scale: str):
    """The Spark result equals the DuckDB reference result (same columns, same multiset)."""
    con = duck(scale)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    got = [tuple(r) for r in df.collect()]
    want = rel.fetchall()
    assert len(got) == len(want), (len(got), len(want))
    if not rows_equal(got, want):
        ga = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
        wa = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
        diff = [(x, y) for x, y in zip(ga, wa) if x != y][:3]
        raise AssertionError(f"results differ, first differences: {diff}")
