"""The ingest job: choose a reader per uploaded file, reject unsupported and empty files, load
the rest and standardize their headers."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.operators import headers
from wellmetrics.sources.database import read_table
from wellmetrics.sources.excel import read_excel
from wellmetrics.sources.files import read_csv, read_json

# Reader per supported file type; other types (such as legacy .xls and .txt) are rejected.
READERS = {"csv": "csv", "json": "json", "xlsx": "excel", "db": "database"}


def reader_for(file_type) -> F.Column:
    """The reader name for a file-type column, null when the type is unsupported."""
    mapping = F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[F.lower(F.trim(file_type))]


def file_outcomes(
    files: DataFrame,
    rows: DataFrame,
    file_col: str = "file_id",
    type_col: str = "file_type",
    size_col: str = "size_bytes",
) -> DataFrame:
    """One row per file: its reader, and ``status`` 'unsupported' (no reader), 'empty' (no
    bytes or no rows) or 'loaded', with the rows loaded. ``rows`` holds the loaded rows with
    their file id."""
    counts = rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"))
    joined = files.join(counts, file_col, "left")
    reader = reader_for(F.col(type_col))
    n = F.coalesce(F.col("_rows"), F.lit(0))
    status = (
        F.when(reader.isNull(), "unsupported")
        .when((F.col(size_col) == 0) | (n == 0), "empty")
        .otherwise("loaded")
    )
    return joined.select(
        file_col,
        type_col,
        status.alias("status"),
        reader.alias("reader"),
        F.when(status == "loaded", n).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def load_dataset(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    source_type: str | None = None,
    candidates: Sequence[tuple[str, str]] | None = None,
    jdbc_table: str = "kpi_data",
) -> DataFrame:
    """Load one uploaded source with the reader for its type (or file extension), rejecting
    missing, unsupported or empty input, and standardize its column names to the dictionary."""
    kind = (source_type or os.path.splitext(path)[1].lstrip(".")).lower()
    reader = READERS.get(kind)
    if reader is None:
        raise ValueError(f"unsupported source type {kind!r}")
    if reader == "csv":
        df = read_csv(spark, path, schema)
    elif reader == "json":
        df = read_json(spark, path, schema)
    elif reader == "excel":
        df = read_excel(spark, path, schema)
    else:
        df = read_table(spark, path, jdbc_table, None, 1, schema=schema)
    if df.isEmpty():
        raise ValueError(f"no rows in {path}")
    if candidates:
        df = headers.standardize_columns(df, candidates)
    return df
