"""CSV files read without a schema: their types, and a typed table that holds every line once."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from wellmetrics.sources.undeclared import fitting_types, load_undeclared_csv, narrowest_type


@pytest.mark.parametrize("cells, kind", [
    (["1", "-20", "+3", "null"], "bigint"),
    (["9223372036854775807", "9223372036854775808"], "double"),
    (["1", "2.5", ".5", "1e-3", "-Infinity"], "double"),
    (["", "NA", None], "double"),
    (["2020-02-29", "2020-02-29 23:59:59.123456"], "timestamp"),
    (["2021-02-29"], "string"),
    (["2020-01-01  10:00:00"], "string"),
    (["1", "2020-01-01"], "string"),
    ([" 1"], "string"),
    (["1\n"], "string"),
    (["1,5"], "string"),
    (["infinity"], "string"),
])
def test_type_of_cells(spark, cells, kind):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert df.agg(narrowest_type(F.bit_and(fitting_types(F.col("cell"))))).first()[0] == kind


# Made-up sheets: other columns and orders in each, a quoted line break, repeated and empty headers, and no data lines.
SHEETS = {
    "a.csv": 'well,cost,"note, long"\nMAR-1,10,"first ""line""\nsecond"\nMAR-2,,x\nMAR-2,,x\n',
    "b.csv": "cost,well,day\n2.5,7,2020-01-01\nNaN,8,null\n",
    "deep/c.csv": "well,,well\r\nSUR-1,1,2\r\n",
    "d.csv": "well,day\n",
    "empty.csv": "",
}


def test_sheets_with_columns_of_their_own(spark, tmp_path):
    for name, text in SHEETS.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    found = load_undeclared_csv(spark, str(tmp_path / "in"), str(tmp_path / "types"), str(tmp_path / "rows"))
    types = {(r["file"].rsplit("/", 1)[1], r["column_name"]): tuple(r)[2:] for r in found.collect()}
    assert types == {
        ("a.csv", "well"): (0, "string", "string", 0),
        ("a.csv", "cost"): (1, "bigint", "double", 2),
        ("a.csv", "note, long"): (2, "string", "string", 0),
        ("b.csv", "cost"): (0, "double", "double", 1),
        ("b.csv", "well"): (1, "bigint", "string", 0),
        ("b.csv", "day"): (2, "timestamp", "timestamp", 1),
        ("c.csv", "well"): (0, "string", "string", 0),
        ("c.csv", "Unnamed: 1"): (1, "bigint", "bigint", 0),
        ("c.csv", "well.1"): (2, "bigint", "bigint", 0),
        ("d.csv", "well"): (0, "double", "string", 0),
        ("d.csv", "day"): (1, "double", "timestamp", 0),
    }
    rows = spark.read.parquet(str(tmp_path / "rows")).select("well", "cost", "note, long", "day", "`Unnamed: 1`", "`well.1`")
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r) for r in rows.collect()), key=key) == sorted([
        ("MAR-1", 10.0, 'first "line"\nsecond', None, None, None),
        ("MAR-2", None, "x", None, None, None),
        ("MAR-2", None, "x", None, None, None),
        ("7", 2.5, None, dt.datetime(2020, 1, 1), None, None),
        ("8", None, None, None, None, None),
        ("SUR-1", None, None, None, 1, 2),
    ], key=key)


def test_one_layout_and_no_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("x,y\n1,Infinity\n")
    load_undeclared_csv(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "r"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "r")).collect()] == [(1, math.inf)]
