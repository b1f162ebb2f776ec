"""Frequencies of text values: counts with shares, distinct values, and top-k per column or
per group. Top-k cuts use ``row_number() <= k`` so Spark keeps only k rows per window group
on each partition before the final shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellmetrics.functions import col
from wellmetrics.operators.common import (
    COLUMN,
    HEAD,
    VALUE,
    rank_within,
    ranked_within,
    require_columns,
    sent_along,
    string_columns,
    text_digest,
    text_long_form,
)
from wellmetrics.sources.storage import saved


def _value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    long = text_long_form(df, cols, by).where(F.col(VALUE).isNotNull())
    return long.groupBy(*by, COLUMN, VALUE).agg(F.count(F.lit(1)).alias("count"))


def category_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every non-null value of each column with its count, its share of the column's non-null
    rows, the column total and distinct count, and its rank (count descending, then value)."""
    cols = list(cols) if cols is not None else string_columns(df)
    counts = _value_counts(df, cols)
    totals = counts.groupBy(COLUMN).agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("distinct_count")
    )
    # One row per chosen column.
    out = counts.join(F.broadcast(totals), COLUMN)
    # Every value is ranked, so a column with many values must not sit in one task.
    out = ranked_within(out, [COLUMN], [F.col("count").desc(), F.col(VALUE)])
    return out.select(
        COLUMN,
        VALUE,
        "count",
        (100.0 * F.col("count") / F.col("total")).alias("pct"),
        F.col("total").cast("bigint").alias("total"),
        "distinct_count",
        F.col("rank").cast("int").alias("rank"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one column, compared exactly."""
    require_columns(df, [column])
    return df.select(col(column).alias(column)).where(F.col(column).isNotNull()).distinct()


def top_categories(df: DataFrame, cols: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each text column: ``(column_name, rank, value, count)``,
    ties by value in code-point order.

    Long texts are counted by their beginning and a digest; only those that may be among the first ``k`` are then
    fetched whole.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    long = text_long_form(df, cols).where(F.col(VALUE).isNotNull())
    keyed = long.select(COLUMN, VALUE, F.substring(VALUE, 1, HEAD).alias("_head"), text_digest(F.col(VALUE)).alias("_digest"))
    counts = keyed.groupBy(COLUMN, "_head", "_digest").agg(F.count(F.lit(1)).alias("count"))
    # Texts that begin alike are told apart only once they are whole, so all of them stay in until then.
    order = [F.col("count").desc(), F.col("_head")]
    leading = counts.withColumn("_place", F.rank().over(Window.partitionBy(COLUMN).orderBy(*order))).where(F.col("_place") <= k)
    leading = saved(leading.drop("_place"))
    wanted = sent_along(leading.where("_digest is not null"))
    fetched = keyed.where("_digest is not null").join(wanted, [COLUMN, "_head", "_digest"])
    # Copies of a text collapse on each partition.
    fetched = fetched.groupBy(COLUMN, "_head", "_digest", "count").agg(F.min(VALUE).alias(VALUE)).select(COLUMN, VALUE, "count")
    short = leading.where("_digest is null").select(COLUMN, F.col("_head").alias(VALUE), "count")
    top = rank_within(short.unionByName(fetched), [COLUMN], [F.col("count").desc(), F.col(VALUE)])
    return top.where(F.col("rank") <= k).select(
        COLUMN, F.col("rank").cast("int").alias("rank"), VALUE, "count"
    )


def grouped_top_categories(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: int = 20
) -> DataFrame:
    """Per group and column, the ``k`` most frequent values with their share of all rows of the
    group (nulls included) and the distinct count before the cut."""
    by = list(by)
    src = df
    for b in by:
        src = src.where(col(b).isNotNull())
    counts = _value_counts(src, cols, by)
    group_rows = src.groupBy(*[col(b).alias(b) for b in by]).agg(F.count(F.lit(1)).alias("_rows"))
    distinct = counts.groupBy(*by, COLUMN).agg(F.count(F.lit(1)).alias("distinct_count"))
    top = rank_within(counts, [*by, COLUMN], [F.col("count").desc(), F.col(VALUE)])
    top = top.where(F.col("rank") <= k)
    if by:
        top = top.join(group_rows, by).join(distinct, [*by, COLUMN])
    else:
        # Whole-table row count as a scalar subquery; one distinct count per chosen column.
        top = top.withColumn("_rows", group_rows.scalar()).join(F.broadcast(distinct), COLUMN)
    return top.select(
        *by,
        COLUMN,
        F.col("rank").cast("int").alias("rank"),
        VALUE,
        "count",
        (100.0 * F.col("count") / F.col("_rows")).alias("pct"),
        "distinct_count",
    )
