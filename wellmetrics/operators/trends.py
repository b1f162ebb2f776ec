"""Time series over calendar buckets: monthly statistics and counts, span-adaptive resampling,
least-squares trends with a significance test, trend lines, activity totals and chunk means.

Rows are first reduced to one row per bucket with an ordinary aggregate; windows then run over
those buckets only (partitioned by column and group), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import (
    col,
    month_label,
    parse_date_text,
    period_end,
    student_t_p_value,
    whole_days_between,
)
from wellmetrics.functions.expressions import grain_for_span
from wellmetrics.operators.cleaning import detect_date_columns
from wellmetrics.operators.common import (
    COLUMN,
    VALUE,
    clean_value,
    long_form,
    positions,
    require_columns,
    timestamp_columns,
)

def _v():
    return F.col(VALUE)


def _dated_long(df: DataFrame, date: str, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    require_columns(df, [date, *cols, *by])
    src = df
    for b in by:
        src = src.where(col(b).isNotNull())
    return long_form(src.where(col(date).isNotNull()), cols, by, extra={"_ts": col(date)})


def _drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    for b in by:
        df = df.where(col(b).isNotNull())
    return df


def monthly_stats(df: DataFrame, date: str, cols: Sequence[str]) -> DataFrame:
    """Per column and month ``yyyy-MM``: mean, min, max and count of the values that have a
    date. Months without values are absent."""
    long = _dated_long(df, date, cols).where(_v().isNotNull())
    return long.groupBy(COLUMN, month_label(F.col("_ts")).alias("month")).agg(
        F.avg(_v()).alias("mean"), F.min(_v()).alias("min"), F.max(_v()).alias("max"), F.count(_v()).alias("count")
    )


def monthly_counts(df: DataFrame, date_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per month for every date column; null dates skipped, empty months absent. Without
    typed date columns, text columns whose every value parses as a date are used (decided by one
    aggregate; the result has one row per column)."""
    if date_cols is None:
        date_cols = timestamp_columns(df)
        if not date_cols:
            found = detect_date_columns(df).where(F.col("is_date")).select("column_name").collect()
            date_cols = [r[0] for r in found]
    date_cols = list(date_cols)
    if not date_cols:
        raise ValueError("no date columns")
    kinds = {f.name: f.dataType for f in df.schema.fields}
    dates = {c: parse_date_text(col(c)) if isinstance(kinds[c], T.StringType) else col(c) for c in date_cols}
    wide = df.select(*[month_label(dates[c]).alias(c) for c in date_cols])
    long = wide.unpivot([], date_cols, COLUMN, "month").where(F.col("month").isNotNull())
    return long.groupBy(COLUMN, "month").agg(F.count(F.lit(1)).alias("count"))


def _span_grain(df: DataFrame, date: str, by: Sequence[str]) -> DataFrame:
    """Per group: the whole-day span of its dates and the grain it implies."""
    spans = df.where(col(date).isNotNull()).groupBy(*[col(b).alias(b) for b in by]).agg(
        whole_days_between(F.min(col(date)), F.max(col(date))).alias("_span")
    )
    return spans.withColumn("grain", grain_for_span(F.col("_span")))


def resample(df: DataFrame, date: str, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Bucket means whose grain each group picks from its own time span: rows
    ``(*by, column_name, grain, bucket, mean, count)`` for non-empty buckets."""
    by = list(by)
    long = _dated_long(df, date, cols, by)
    grains = _span_grain(df, date, by)
    for b in by:
        grains = grains.where(F.col(b).isNotNull())
    # A bucket is made of whole days, so rows are summed up by day before they meet their group's grain:
    # a common group then brings one row per day, not all of its rows.
    days = long.where(_v().isNotNull()).groupBy(*by, COLUMN, F.to_date("_ts").cast("timestamp_ntz").alias("_ts"))
    days = days.agg(F.sum(_v()).alias("_sum"), F.count(_v()).alias("_count"))
    if by:
        joined = days.join(grains.select(*by, "grain"), by)
    else:
        joined = days.withColumn("grain", grains.select("grain").scalar())
    bucketed = joined.withColumn("bucket", period_end(F.col("_ts"), F.col("grain")))
    agg = bucketed.groupBy(*by, COLUMN, "grain", "bucket").agg(
        (F.sum("_sum") / F.sum("_count")).alias("mean"), F.sum("_count").alias("count")
    )
    return agg


def adaptive_resample(df: DataFrame, date: str, cols: Sequence[str]) -> DataFrame:
    """Whole-table bucket means: daily up to a 30-day span, weekly to 180, monthly to 730,
    else yearly; labels are period ends."""
    return resample(df, date, cols).select(COLUMN, "grain", "bucket", "mean", "count")


def fit_buckets(buckets: DataFrame, keys: Sequence[str], order: str = "bucket", y: str = "mean") -> DataFrame:
    """Least-squares fit of bucket means on their ordinal position 0..n-1 per ``keys``.

    Returns ``(*keys, buckets, slope, intercept, r, r2, strength, direction, p_value,
    significant)``; every fit field is null under two buckets. r is 0 when the means are
    constant; with two unequal buckets the p-value is 0.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    pts = buckets.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
    yy, xx = F.col(y), F.col("_x")
    fit = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("buckets"),
        F.regr_slope(yy, xx).alias("_slope"),
        F.regr_intercept(yy, xx).alias("_intercept"),
        F.regr_sxx(yy, xx).alias("_sxx"),
        F.regr_syy(yy, xx).alias("_syy"),
        F.regr_sxy(yy, xx).alias("_sxy"),
    )
    n = F.col("buckets")
    enough = n >= 2
    r = F.when(F.col("_syy") > 0, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).otherwise(0.0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    p = (
        F.when(n == 2, F.when(F.col("_syy") > 0, 0.0).otherwise(1.0))
        .otherwise(student_t_p_value(F.col("_r"), n))
    )
    slope = F.col("_slope")
    return (
        fit.withColumn("_r", F.when(enough, r))
        .withColumn("_p", F.when(enough, p))
        .select(
            *keys,
            "buckets",
            F.when(enough, slope).alias("slope"),
            F.when(enough, F.col("_intercept")).alias("intercept"),
            F.col("_r").alias("r"),
            (F.col("_r") * F.col("_r")).alias("r2"),
            F.abs(F.col("_r")).alias("strength"),
            F.when(enough, F.when(slope > 0, "up").when(slope < 0, "down").otherwise("flat")).alias("direction"),
            F.col("_p").alias("p_value"),
            (F.col("_p") < 0.05).alias("significant"),
        )
    )


def monthly_buckets(df: DataFrame, date: str, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean of each column's values per calendar month (``bucket`` as ``yyyy-MM``) and group."""
    long = _dated_long(df, date, cols, by).where(_v().isNotNull())
    return long.groupBy(*by, COLUMN, month_label(F.col("_ts")).alias("bucket")).agg(F.avg(_v()).alias("mean"))


def linear_trend(df: DataFrame, date: str, cols: Sequence[str], grain: str = "month") -> DataFrame:
    """Linear trend of bucket means per column (months by default, ``grain="auto"`` follows the
    span), with slope, intercept, r2, strength, direction and two-sided significance."""
    if grain == "auto":
        buckets = resample(df, date, cols).select(COLUMN, "bucket", "mean")
    elif grain == "month":
        buckets = monthly_buckets(df, date, cols)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    # One row per chosen column, those without a bucket included.
    chosen = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias(COLUMN))
    return _with_empty(chosen, fit_buckets(buckets, [COLUMN]), [COLUMN])


def _with_empty(keys: DataFrame, fits: DataFrame, on: Sequence[str]) -> DataFrame:
    """Every row of ``keys`` with its fit; 0 buckets and nulls where it has none."""
    out = keys.join(fits, list(on), "left")
    return out.withColumn("buckets", F.coalesce("buckets", F.lit(0)))


def grouped_trend(df: DataFrame, date: str, column: str, by: Sequence[str]) -> DataFrame:
    """Per group, the trend of ``column`` over buckets whose grain the group picks from its own
    span. A group without values has 0 buckets, and one without dates no grain either."""
    return grouped_trends(df, date, [column], by)


def grouped_trends(df: DataFrame, date: str, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``grouped_trend`` for several columns in one pass: one row per group and column."""
    by = list(by)
    buckets = resample(df, date, cols, by)
    fit = fit_buckets(buckets.select(*by, COLUMN, "bucket", "mean"), [*by, COLUMN])
    groups = _drop_null_keys(df, by).groupBy(*[col(b).alias(b) for b in by]).agg(
        whole_days_between(F.min(col(date)), F.max(col(date))).alias("_span")
    )
    grain = F.when(F.col("_span").isNotNull(), grain_for_span(F.col("_span")))
    chosen = F.explode(F.array(*[F.lit(c) for c in cols])).alias(COLUMN)
    return _with_empty(groups.select(*by, grain.alias("grain"), chosen), fit, [*by, COLUMN]).select(
        *by, "grain", COLUMN, "buckets", "slope", "intercept", "r2", "strength", "direction", "p_value", "significant"
    )


def trend_line(df: DataFrame, date: str, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Monthly means of ``column`` (per group) with the fitted value at each position and a
    strength label from ``abs(r)``: strong above 0.7, moderate above 0.3, else weak."""
    by = list(by)
    keys = [*by, COLUMN]
    buckets = monthly_buckets(df, date, [column], by)
    fit = fit_buckets(buckets, keys)
    w = Window.partitionBy(*keys).orderBy("bucket")
    pts = buckets.withColumn("x", (F.row_number().over(w) - 1).cast("int"))
    label = F.when(F.col("strength") > 0.7, "strong").when(F.col("strength") > 0.3, "moderate").otherwise("weak")
    return pts.join(fit, keys).select(
        *by,
        F.col("bucket").alias("month"),
        "x",
        "mean",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
        F.when(F.col("slope").isNotNull(), label).alias("label"),
    )


def total_activities(df: DataFrame, date: str | None = None) -> DataFrame:
    """The row count (``is_total`` true) and, with a date column, one count per month of it;
    rows without a date count in the total only. One ``rollup`` pass."""
    if date is None:
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("month"), "count"
        )
    require_columns(df, [date])
    rolled = df.select(month_label(col(date)).alias("month")).rollup("month").agg(
        F.count(F.lit(1)).alias("count"), F.grouping("month").alias("_g")
    )
    rolled = rolled.where((F.col("_g") == 1) | F.col("month").isNotNull())
    return rolled.select((F.col("_g") == 1).alias("is_total"), "month", "count")


def activity_change(df: DataFrame, date: str) -> DataFrame:
    """First and last month with rows, their counts, the percentage change and the mean count
    over months with rows; no rows under two months."""
    require_columns(df, [date])
    monthly = df.where(col(date).isNotNull()).groupBy(month_label(col(date)).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = monthly.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min_by("n", "month").alias("first_count"),
        F.max_by("n", "month").alias("last_count"),
        F.avg("n").alias("mean_count"),
        F.count(F.lit(1)).alias("_months"),
    )
    return agg.where(F.col("_months") >= 2).select(
        "first_month",
        "last_month",
        "first_count",
        "last_count",
        (100.0 * (F.col("last_count") - F.col("first_count")) / F.col("first_count")).alias("change_pct"),
        "mean_count",
    )


def chunk_means(df: DataFrame, column: str, order_by: Sequence[str], chunks: int = 12) -> DataFrame:
    """Means of ``chunks`` consecutive equal runs of rows in ``order_by`` order, for data without
    dates. Run size is ``max(1, n div chunks)``; rows past the last full run are dropped.

    Row positions come from a range-partitioned sort with per-partition offsets, so no single
    task sees all rows.
    """
    require_columns(df, [column, *order_by])
    src = df.select(*[col(o).alias(o) for o in order_by], clean_value(df, column).alias("_v"))
    placed = positions(src, [F.col(o) for o in order_by], "_pos")
    size = F.greatest(F.floor(df.agg(F.count(F.lit(1))).scalar() / chunks), F.lit(1))
    chunked = placed.withColumn("chunk", F.floor(F.col("_pos") / size).cast("int")).where(F.col("chunk") < chunks)
    return chunked.groupBy("chunk").agg(F.count(F.lit(1)).alias("rows"), F.avg("_v").alias("mean"))
