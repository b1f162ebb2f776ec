"""Descriptive statistics over the long form ``(*by, column_name, value)``.

Every operator here is one or two aggregation passes: a partial aggregate on each partition,
one shuffle keyed by ``(*by, column_name)``, and, for outliers, a look at the distinct values
that the quartiles were found in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmetrics.functions import col
from wellmetrics.operators.common import (
    COLUMN,
    VALUE,
    clean_value,
    grouped_stats,
    long_form,
    numeric_columns,
    quantiles_of,
    require_columns,
    weighted_values,
)
from wellmetrics.sources.storage import saved

def _v():
    return F.col(VALUE)


def _basic_aggs():
    return [
        F.count(_v()).alias("count"),
        F.avg(_v()).alias("mean"),
        F.stddev_samp(_v()).alias("std"),
        F.min(_v()).alias("min"),
        F.max(_v()).alias("max"),
    ]


QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")


def describe(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per numeric column (and group): count, mean, sample std, min, quartiles, max.

    NaN and infinities count as missing; quartiles interpolate linearly.
    """
    cols = list(cols) if cols is not None else [c for c in numeric_columns(df) if c not in by]
    long = long_form(_drop_null_keys(df, by), cols, by)
    stats = grouped_stats(long, [*by, COLUMN], _basic_aggs(), VALUE, QUARTILES, QUARTILE_NAMES)
    return stats.select(
        *by, COLUMN, "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def _drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    for b in by:
        df = df.where(col(b).isNotNull())
    return df


def grouped_summary(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), pct_of_rows: bool = True
) -> DataFrame:
    """Outlier summary with fences per ``(*by, column)``.

    Adds to ``describe``: ``nulls`` (null values in the group), ``outliers`` (values strictly
    outside ``[q1 - 1.5 IQR, q3 + 1.5 IQR]``), ``outlier_pct`` and the outliers' extremes.
    ``outlier_pct`` is of all rows of the group when ``pct_of_rows``, else of non-null values.
    Rows with a null group key are dropped.
    """
    by = list(by)
    require_columns(df, list(cols) + by)
    long = long_form(_drop_null_keys(df, by), cols, by)
    keys = [*by, COLUMN]
    weighted = weighted_values(long, keys, VALUE)
    stats = long.groupBy(*keys).agg(*_basic_aggs(), F.count(F.lit(1)).alias("rows"))
    # Few rows beside the table's: the quartiles of every group and column.
    quartiles = saved(quantiles_of(weighted, keys, VALUE, QUARTILES, QUARTILE_NAMES))
    stats = stats.join(quartiles, keys, "left")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fences = quartiles.select(*keys, (F.col("q1") - reach).alias("_lo"), (F.col("q3") + reach).alias("_hi"))
    # Outliers are found among the distinct values of a group, not among its rows.
    flagged = weighted.join(fences, keys).where((_v() < F.col("_lo")) | (_v() > F.col("_hi")))
    outliers = flagged.groupBy(*by, COLUMN).agg(
        F.sum("_w").alias("outliers"),
        F.min(_v()).alias("outlier_min"),
        F.max(_v()).alias("outlier_max"),
    )
    out = stats.join(outliers, [*by, COLUMN], "left")
    denominator = F.col("rows") if pct_of_rows else F.col("count")
    return out.select(
        *by,
        COLUMN,
        "count",
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        (F.col("rows") - F.col("count")).alias("nulls"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        F.when(
            denominator > 0, 100.0 * F.coalesce(F.col("outliers"), F.lit(0)) / denominator
        ).otherwise(F.lit(0.0) if pct_of_rows else F.lit(None).cast("double")).alias("outlier_pct"),
        "outlier_min",
        "outlier_max",
    )


def summary_with_outliers(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-table outlier summary; ``outlier_pct`` is a share of non-null values, null when a
    column has no values."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return grouped_summary(df, cols, (), pct_of_rows=False)


def shape_moments(value: str = VALUE):
    """n, mean, sample std, population skewness and excess kurtosis aggregates of ``value``."""
    v = F.col(value)
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.skewness(v).alias("_skew"),
        F.kurtosis(v).alias("_kurt"),
        F.var_pop(v).alias("_m2"),
    ]


def distribution_shape(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: n, mean, median, sample std, min, max, population skewness and excess
    kurtosis. Skewness and kurtosis are null when n <= 2 or the variance is 0."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = long_form(df, cols)
    aggs = [*shape_moments(), F.min(_v()).alias("min"), F.max(_v()).alias("max")]
    agg = grouped_stats(long, [COLUMN], aggs, VALUE, (0.5,), ("median",))
    guard = (F.col("n") > 2) & (F.col("_m2") > 0)
    return agg.select(
        COLUMN,
        "n",
        "mean",
        "median",
        "std",
        "min",
        "max",
        F.when(guard, F.col("_skew")).alias("skewness"),
        F.when(guard, F.col("_kurt")).alias("kurtosis"),
    )


def group_overview(
    df: DataFrame, key: str, cols: Sequence[str], limit: int = 10
) -> DataFrame:
    """Mean, sum and count of each column for the first ``limit`` groups in key order.

    The key order limit is a top-k: Spark keeps only ``limit`` groups per partition before the
    final merge.
    """
    require_columns(df, [key, *cols])
    long_aggs = []
    for c in cols:
        v = clean_value(df, c)
        long_aggs += [
            F.avg(v).alias(f"{c}_mean"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{c}_sum"),
            F.count(v).alias(f"{c}_count"),
        ]
    grouped = df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*long_aggs)
    return grouped.orderBy(F.col(key).asc()).limit(limit)


def approx_summary(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    relative_error: float = 1e-4,
) -> DataFrame:
    """Approximate quartiles per ``(*by, column)`` for groups too large for exact percentiles.

    Uses Spark's mergeable quantile sketch: each returned quartile is a value of the group whose
    rank is within ``relative_error * n`` of the target rank. ``n`` is exact.
    """
    by = list(by)
    long = long_form(_drop_null_keys(df, by), cols, by)
    accuracy = int(round(1.0 / relative_error))
    q = F.percentile_approx(_v(), [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy(*by, COLUMN)
        .agg(F.count(_v()).alias("n"), q.alias("_q"))
        .select(
            *by,
            COLUMN,
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def outlier_rows(df: DataFrame, column: str, by: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose value lies strictly outside their group's 1.5-IQR fences, with the fences.

    The fences come from ``grouped_summary``-style quartiles per group (one small row per group);
    each row is then compared with its group's fences through an equi-join on the group key.
    """
    by = list(by)
    src = _drop_null_keys(df, by)
    long = long_form(src, [column], by)
    fences = grouped_stats(long, [*by, COLUMN], [F.count(_v()).alias("_n")], VALUE, (0.25, 0.75), ("q1", "q3"))
    fences = fences.select(
        *by,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    rows = src.select(*[col(k).alias(k) for k in [*by, *keep]], clean_value(df, column).alias(column))
    joined = rows.join(fences, by)
    return joined.where((F.col(column) < F.col("low_fence")) | (F.col(column) > F.col("high_fence")))
