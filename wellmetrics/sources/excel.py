"""Reading the first sheet of ``.xlsx`` workbooks on the executors.

No spreadsheet library is needed: a workbook is a zip of XML parts. Each workbook is loaded as
one binary row and decoded where it lies by ``mapInPandas`` (shared strings, sparse cells, date
styles, day serials of the 1900 date system), so a folder of workbooks decodes in parallel.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Code of this module runs inside Python workers; ship it with each task by value so the
# workers need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PACKAGE_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = frozenset(list(range(14, 23)) + [45, 46, 47])
# Day zero of the 1900 date system as spreadsheets count it (serial 60 is the phantom 1900-02-29).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]')


def column_index(letters: str) -> int:
    """0-based index of a column reference such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def serial_to_timestamp(serial: float) -> dt.datetime:
    """A 1900-system day serial as a timestamp, rounded to the millisecond."""
    return SERIAL_EPOCH + dt.timedelta(milliseconds=round(serial * 86400000.0))


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{MAIN}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell formats that show dates."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            code = _QUOTED.sub("", f.get("formatCode", "")).lower()
            custom[int(f.get("numFmtId"))] = any(ch in code for ch in "dmyhs")
    out = set()
    xfs = root.find(f"{MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def first_sheet_rows(content: bytes) -> tuple[list[str], list[dict[int, object]]]:
    """Header texts and data rows (column index to value) of a workbook's first sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    if sheet is None:
        return [], []
    rid = sheet.get(f"{REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PACKAGE_REL}Relationship") if r.get("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else "xl/" + target
    try:
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    except KeyError:
        shared = []
    dates = _date_styles(zf)
    rows: dict[int, dict[int, object]] = {}
    for row in ET.fromstring(zf.read(part)).iter(f"{MAIN}row"):
        for c in row.iter(f"{MAIN}c"):
            m = _CELL_REF.match(c.get("r", ""))
            if not m:
                continue
            r, ci = int(m.group(2)), column_index(m.group(1))
            kind = c.get("t", "n")
            v = c.find(f"{MAIN}v")
            if kind == "inlineStr":
                value: object = _text(c.find(f"{MAIN}is"))
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                number = float(v.text)
                value = serial_to_timestamp(number) if int(c.get("s", "0")) in dates else number
            rows.setdefault(r, {})[ci] = value
    if not rows:
        return [], []
    ordered = [rows[k] for k in sorted(rows)]
    header_cells = ordered[0]
    width = max(header_cells) + 1 if header_cells else 0
    header = [str(header_cells.get(i, "")) for i in range(width)]
    return header, ordered[1:]


def _convert(value, data_type: T.DataType):
    if value is None:
        return None
    if isinstance(data_type, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, dt.datetime):
            return value
        if isinstance(value, float):
            return serial_to_timestamp(value)
        return pd.to_datetime(value, errors="coerce")
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return None
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    return value


def _decoder(schema: T.StructType):
    names = [f.name for f in schema.fields]
    types = [f.dataType for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                header, rows = first_sheet_rows(bytes(content))
                where = {h.strip(): i for i, h in enumerate(header)}
                out = {n: [] for n in names}
                for r in rows:
                    for n, t in zip(names, types):
                        i = where.get(n)
                        out[n].append(_convert(r.get(i), t) if i is not None else None)
                frame = pd.DataFrame(out, columns=names)
                for n, t in zip(names, types):
                    if isinstance(t, (T.LongType, T.IntegerType)):
                        frame[n] = frame[n].astype("Int64")
                    elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
                        frame[n] = pd.to_datetime(frame[n])
                yield frame

    return decode


def read_excel(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
               glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every workbook under ``path``, its header row matched to ``schema``
    by name, as one typed table. Columns absent from a sheet are null."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    # The file source packs workbooks into splits by size, so decoding spreads over the
    # cluster without moving any file's bytes through a shuffle.
    return files.select("content").mapInPandas(_decoder(schema), schema)
