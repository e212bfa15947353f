"""CSV sources and sinks: the build over feeds landed as CSV equals the build over the tables."""

from __future__ import annotations

import os

import pytest

from rallypoint import schemas
from rallypoint.plans import build
from rallypoint.sources import csv as csv_io
from rallypoint.sources.feeds import read_raw_bio, read_raw_scores, read_raw_stats

from comparing import data_dir


def _land(df, path, header):
    (df.write.option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_build_from_csv_equals_build_from_tables(spark, scratch_dir):
    d = data_dir("odd")
    _land(read_raw_stats(spark, d), f"{scratch_dir}/stats", False)
    _land(read_raw_scores(spark, d), f"{scratch_dir}/scores", False)
    # Player facts land with a header and in another column order: they are bound by name.
    bio = read_raw_bio(spark, d)
    _land(bio.select(*reversed(bio.columns)), f"{scratch_dir}/bio", True)
    from_csv = build.stages_from_csv(spark, f"{scratch_dir}/stats", f"{scratch_dir}/scores", f"{scratch_dir}/bio")
    from_tables = build.stages_from_tables(spark, d)
    for stage in ("clean_stats", "clean_scores", "clean_bio", "matches"):
        a = sorted(map(tuple, getattr(from_csv, stage).collect()), key=repr)
        b = sorted(map(tuple, getattr(from_tables, stage).collect()), key=repr)
        assert a == b, stage


def _files(folder, **texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_line_readers_keep_blank_lines(spark, scratch_dir):
    path = _files(f"{scratch_dir}/lines", one="h1\na\n\nb\n", two="h2\n", three="h3\n\n\n c", none="")
    assert sorted(r[0] for r in csv_io.read_lines(spark, path).collect()) == ["", "", "", " c", "a", "b", "h1", "h2", "h3"]
    assert sorted(r[0] for r in csv_io.read_lines_skip_headers(spark, path).collect()) == ["", "", "", " c", "a", "b"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7")
    try:
        assert sorted(r[0] for r in csv_io.read_lines_skip_headers(spark, path).collect()) == ["", "", "", " c", "a", "b"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_file_is_bound_by_its_own_header(spark, scratch_dir):
    path = _files(f"{scratch_dir}/own", one="a,b,c\n1,2,3\n", two='c,a,b\n3,1,"x\ny, ""z"" "\n,,\n"", 1,2\n', three="b,a,c\n", none="")
    rows = csv_io.read_csv_with_header(spark, path, ["a", "b", "c"])
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([("1", "2", "3"), ("1", 'x\ny, "z" ', "3"), (None, None, None), (" 1", "2", "")], key=repr)
    assert sorted(map(tuple, rows.select("b").collect()), key=repr) == sorted([("2",), ('x\ny, "z" ',), (None,), ("2",)], key=repr)


@pytest.mark.parametrize("text", ["a,b\n1,2\n", "a,b,c\n1,2\n", "a,b,c\n1,2,3,4\n", "a,b,c,d\n1,2,3,4\n", "a,b,x\n1,2,3\n", "a,b,b\n1,2,3\n"])
def test_files_that_do_not_fit_fail(spark, scratch_dir, text):
    good = "a,b,c\n1,2,3\n"
    with pytest.raises(Exception):
        csv_io.read_csv_with_header(spark, _files(f"{scratch_dir}/named", good=good, bad=text), ["a", "b", "c"]).select("a").collect()
    if text.split()[1].count(",") != 2:
        with pytest.raises(Exception):
            csv_io.read_csv_headerless(spark, _files(f"{scratch_dir}/placed", good=good, bad=text), ["a", "b", "c"]).select("a").collect()


def test_single_file_sink_and_typed_read(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x, y", 2.5), (2, ' "q" ', 0.1)], "a int, s string, d double")
    csv_io.write_csv_single(df, f"{scratch_dir}/one")
    back = csv_io.read_typed_csv(spark, f"{scratch_dir}/one", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert len([f for f in __import__("os").listdir(f"{scratch_dir}/one") if f.endswith(".csv")]) == 1
    assert schemas.string_schema(["a"]).fieldNames() == ["a"]
