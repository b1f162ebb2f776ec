"""Previews and pages of rows in an explicit order, made safe for JSON display.

A page near the start is a top-k: Spark keeps ``offset + limit`` rows per partition before the final merge. For one further on, the
range of keys that it covers is found first, so it needs no more memory than the first page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col, finite
from wellmetrics.operators.common import positions
from wellmetrics.sources.storage import saved

#: Pages that end after this row are found by the range of their keys.
DEEP = 100_000


def iso_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss``, with a microsecond fraction only when non-zero."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def json_safe(df: DataFrame) -> DataFrame:
    """Non-finite doubles become null, timestamps and dates ISO text, complex cells JSON text."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = finite(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_text(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def _ordered_slice(df: DataFrame, order_by: Sequence[str], offset: int, limit: int) -> DataFrame:
    """Rows at positions ``offset + 1 .. offset + limit`` in ``order_by`` order, numbered.

    Columns not named in ``order_by`` break remaining ties, so the slice is deterministic. Spark plans it
    as a top-k, or as a distributed sort where ``offset + limit`` exceeds
    ``spark.sql.execution.topKSortFallbackThreshold``.
    """
    keys = [col(o) for o in order_by] + [col(c) for c in df.columns if c not in order_by]
    sliced = df.orderBy(*keys).offset(offset).limit(limit) if offset else df.orderBy(*keys).limit(limit)
    # The slice holds at most ``limit`` rows, so numbering it in one partition is bounded.
    w = Window.orderBy(*keys)
    return sliced.withColumn("row_number", F.row_number().over(w) + F.lit(offset))


def _deep_slice(df: DataFrame, order_by: Sequence[str], offset: int, limit: int) -> DataFrame:
    """``_ordered_slice`` for a page far from the start: the order columns alone are put in order, in ranges, to find the first and last
    key of the page; only rows between these are then sorted. No task holds the rows before the page."""
    keys = [col(o) for o in order_by]
    placed = positions(df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)]), [F.col(f"_k{i}") for i in range(len(keys))], "_at")
    placed = placed.select(F.struct(*[F.col(f"_k{i}") for i in range(len(keys))]).alias("_key"), "_at")
    bounds = saved(placed.where((F.col("_at") >= offset) & (F.col("_at") < offset + limit)).agg(F.min("_key").alias("low"), F.max("_key").alias("high")))
    low, high = bounds.select("low").scalar(), bounds.select("high").scalar()
    # Rows with the page's first key may begin on an earlier page.
    start = placed.where(F.col("_key") == low).agg(F.min("_at")).first()[0]
    if start is None:
        return _ordered_slice(df.limit(0), order_by, 0, limit)
    key = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    page = _ordered_slice(df.where((key >= low) & (key <= high)), order_by, offset - start, limit)
    return page.withColumn("row_number", F.col("row_number") + F.lit(start))


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 100) -> DataFrame:
    """The first ``limit`` rows in order, numbered from 1, made JSON-safe."""
    first = _ordered_slice(df, order_by, 0, limit)
    return json_safe(first).select(
        F.col("row_number").cast("int").alias("row_number"), *[col(c) for c in df.columns]
    )


def paginate(df: DataFrame, order_by: Sequence[str], offset: int = 0, limit: int = 100) -> DataFrame:
    """One page: rows ``offset + 1 .. offset + limit`` with their position, the table's row count
    and ``ceil(rows / limit)`` pages (1 when ``limit <= 0``)."""
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    pages = F.ceil(total / F.lit(limit)) if limit > 0 else F.lit(1)
    if limit <= 0:
        page = df.limit(0).withColumn("row_number", F.lit(0).cast("bigint"))
    else:
        page = (_deep_slice if offset + limit > DEEP else _ordered_slice)(df, order_by, offset, limit)
    return page.select(
        F.col("row_number").cast("bigint").alias("row_number"),
        *[col(c) for c in df.columns],
        total.alias("total_rows"),
        pages.cast("bigint").alias("total_pages"),
    )
