"""Landed-line parsing against a plain Python parser, on the real tables and on made-up lines."""

from __future__ import annotations

import pytest

from rallypoint import schemas
from rallypoint.sources import landed
from rallypoint.sources.feeds import read_bio_lines

from comparing import data_dir

N = len(schemas.BIO_COLUMNS)


def _split(text: str):
    fields, cur, inq = [], [], False
    for ch in text:
        if ch == '"':
            inq = not inq
            cur.append(ch)
        elif ch == "," and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        out.append(f if f != "" else None)
    return out


def brute_force(rows):
    """Parse (path, line_no, line) triples the slow, obvious way."""
    norm = {}
    for path, no, line in rows:
        t = line[1:] if line.startswith("﻿") else line
        t = t[:-1] if t.endswith("\r") else t
        norm[(path, no)] = (line, t)
    headers = {p: t for (p, no), (_, t) in norm.items() if no == 1}
    good, bad = [], []
    for (path, no), (line, t) in norm.items():
        if no == 1 or t == "" or t == headers.get(path):
            continue
        balanced = t.count('"') % 2 == 0
        fields = _split(t)
        if balanced and len(fields) == N:
            good.append((path, no, *fields))
        else:
            bad.append((path, no, line, len(fields) if balanced else None))
    return sorted(good, key=repr), sorted(bad, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, scale):
    lines = read_bio_lines(spark, data_dir(scale))
    good, bad = brute_force([tuple(r) for r in lines.collect()])
    got_good = sorted((tuple(r) for r in landed.parse_bio_lines(lines).collect()), key=repr)
    got_bad = sorted((tuple(r) for r in landed.quarantine_bio_lines(lines).collect()), key=repr)
    assert got_good == good
    assert got_bad == bad


def test_made_up_lines(spark):
    # Made-up landed lines: a quoted name with a comma, a repeated header, a blank line,
    # a short line, a semicolon line and an unbalanced quote.
    header = ",".join(schemas.BIO_COLUMNS)
    ok = ",".join(['"Doe, Jane"' if i == 10 else ("" if i == 8 else str(i)) for i in range(N)])
    rows = [("f1", 1, "﻿" + header + "\r"), ("f1", 2, ok + "\r"), ("f1", 3, header), ("f1", 4, ""),
            ("f1", 5, "a,b,c"), ("f1", 6, ";".join(["x"] * N)), ("f1", 7, '"open,' + ok),
            ("f2", 1, header), ("f2", 2, ok)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = {(r["path"], r["line_no"]): r for r in landed.parse_bio_lines(df).collect()}
    assert set(got) == {("f1", 2), ("f2", 2)}
    assert got[("f1", 2)]["winner_name"] == "Doe, Jane"
    assert got[("f1", 2)]["winner_seed"] is None
    bad = {(r["path"], r["line_no"]): r["n_fields"] for r in landed.quarantine_bio_lines(df).collect()}
    assert bad == {("f1", 5): 3, ("f1", 6): 1, ("f1", 7): None}
    assert brute_force(rows)[1] == sorted(
        (tuple(r) for r in landed.quarantine_bio_lines(df).collect()), key=repr)


def test_long_and_odd_lines(spark):
    """Made-up lines: very many quoted fields, one of two carriage returns, a line separator inside quotes."""
    df = spark.createDataFrame([(",".join(['"a,b"'] * 50_000),), ('"x\u2028y",z\r\r',)], "line string")
    long, odd = df.select(landed.split_fields(landed.normalized_line(df.line)).alias("f")).collect()
    assert long.f == ["a,b"] * 50_000
    assert odd.f == ["x\u2028y", "z\r"]
