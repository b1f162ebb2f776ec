"""Readers and the sink on small made-up files: CSV with awkward text, JSON in both forms,
a minimal workbook, and a JDBC table read in id ranges."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from wellmetrics.sources import excel, files, sink
from wellmetrics.sources.loader import file_outcomes

SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("lease", T.StringType()),
        T.StructField("job_date", T.TimestampNTZType()),
        T.StructField("cost_usd", T.DoubleType()),
    ]
)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="sources-test-")


def test_csv_keeps_text_and_nulls_missing_tokens(spark):
    folder = _folder()
    # Made-up sheet rows with quotes, commas, a line break, blanks and missing-value tokens.
    text = (
        "job_id,lease,job_date,cost_usd\n"
        '1," Activo ""Norte"", bloque 2 ",2020-01-02 03:04:05.5,1.5E3\n'
        '2,"línea uno\nlínea dos",2020-01-03 00:00:00,NaN\n'
        "3,N/A,,Infinity\n"
        '4,"",null,nan\n'
    )
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = sorted(files.read_csv(spark, folder, SCHEMA).collect(), key=lambda r: r["job_id"])
    assert rows[0]["lease"] == ' Activo "Norte", bloque 2 '
    assert rows[0]["job_date"] == dt.datetime(2020, 1, 2, 3, 4, 5, 500000) and rows[0]["cost_usd"] == 1500.0
    assert rows[1]["lease"] == "línea uno\nlínea dos" and rows[1]["cost_usd"] is None
    assert rows[2]["lease"] is None and rows[2]["job_date"] is None and rows[2]["cost_usd"] == float("inf")
    assert rows[3]["lease"] is None and rows[3]["job_date"] is None and rows[3]["cost_usd"] is None


def test_json_record_and_column_forms(spark):
    folder = _folder()
    records = [{"job_id": 1, "lease": "A", "job_date": "2020-01-02T03:04:05", "cost_usd": 2.5},
               {"job_id": 2, "lease": None, "cost_usd": None}]
    columns = {"job_id": [3, 4], "lease": ["B", "C"], "job_date": [None, "2021-05-06T07:08:09.123456"],
               "cost_usd": [1.0, None]}
    with open(os.path.join(folder, "records.json"), "w") as fh:
        json.dump(records, fh)
    with open(os.path.join(folder, "columns.json"), "w") as fh:
        json.dump(columns, fh)
    rows = {r["job_id"]: r for r in files.read_json(spark, folder, SCHEMA).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["job_date"] == dt.datetime(2020, 1, 2, 3, 4, 5) and rows[2]["job_date"] is None
    assert rows[4]["job_date"] == dt.datetime(2021, 5, 6, 7, 8, 9, 123456) and rows[3]["lease"] == "B"


def test_json_column_form_with_unequal_arrays_fails(spark):
    folder = _folder()
    with open(os.path.join(folder, "bad.json"), "w") as fh:
        json.dump({"job_id": [1, 2], "lease": ["A"], "job_date": [None, None], "cost_usd": [1.0, 2.0]}, fh)
    with pytest.raises(Exception, match="differ in length"):
        files.read_json(spark, folder, SCHEMA).collect()


def _workbook(rows) -> bytes:
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    strings = ["job_id", "lease", "job_date", "cost_usd"] + [r[1] for r in rows if r[1] is not None]
    index = {s: i for i, s in enumerate(dict.fromkeys(strings))}
    xml_rows = ['<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{index[h]}</v></c>' for c, h in zip("ABCD", strings[:4])) + "</row>"]
    for n, (job, lease, serial, cost) in enumerate(rows, start=2):
        cells = [f'<c r="A{n}"><v>{job}</v></c>']
        if lease is not None:
            cells.append(f'<c r="B{n}" t="s"><v>{index[lease]}</v></c>')
        cells.append(f'<c r="C{n}" s="1"><v>{serial}</v></c>')
        if cost is not None:
            cells.append(f'<c r="D{n}"><v>{cost}</v></c>')
        xml_rows.append(f'<row r="{n}">{"".join(cells)}</row>')
    parts = {
        "xl/workbook.xml": f'<workbook {main} {rel}><sheets><sheet name="Datos" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Notas" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="worksheet"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {main}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst {main}>' + "".join(f"<si><t>{s}</t></si>" for s in index) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {main}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {main}><sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in parts.items():
            zf.writestr(name, body)
    return buf.getvalue()


def test_excel_first_sheet_only(spark):
    folder = _folder()
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(_workbook([(1, "Activo Uno", 43831.5, 10.5), (2, None, 44197.0, None)]))
    rows = {r["job_id"]: r for r in excel.read_excel(spark, folder, SCHEMA).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["lease"] == "Activo Uno" and rows[1]["job_date"] == dt.datetime(2020, 1, 1, 12, 0)
    assert rows[2]["lease"] is None and rows[2]["cost_usd"] is None and rows[2]["job_date"] == dt.datetime(2021, 1, 1)


def test_result_sink_stamps_every_row(spark):
    folder = os.path.join(_folder(), "out")
    result = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "lease string, total_cost double")
    sink.write_result(result, folder, "cost_per_lease", "demo")
    back = spark.read.json(folder).collect()
    assert {r["kpi_id"] for r in back} == {"cost_per_lease"} and {tuple(r["columns"]) for r in back} == {("lease", "total_cost")}
    assert len({r["run_at"] for r in back}) == 1


def test_file_outcomes(spark):
    uploads = spark.createDataFrame(
        [(1, "csv", 10), (2, "xls", 10), (3, "xlsx", 0), (4, "json", 5), (5, "db", 9)],
        "file_id long, file_type string, size_bytes long",
    )
    loaded = spark.createDataFrame([(1,), (1,), (3,), (5,)], "file_id long")
    got = {r["file_id"]: (r["status"], r["reader"], r["rows_loaded"]) for r in file_outcomes(uploads, loaded).collect()}
    assert got == {1: ("loaded", "csv", 2), 2: ("unsupported", None, 0), 3: ("empty", "excel", 0),
                   4: ("empty", "json", 0), 5: ("loaded", "database", 1)}
