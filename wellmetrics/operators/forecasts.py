"""Production forecasts by decline curves.

Output of wells falls by about the same share every month. A group's monthly decline is fitted on all its known months, its present level on the
latest ones alone, which follow new wells and treatments. Both are plain aggregates over one row per group and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmetrics.functions import col
from wellmetrics.operators.common import VALUE, clean_value

#: Latest months with values that set the level, and the largest monthly change that a forecast follows, as a logarithm.
LEVEL_MONTHS = 24
STEEPEST = 0.05


def month_number(date: Column) -> Column:
    """Months counted through the years, so that following months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def monthly_means(df: DataFrame, date: str, column: str, by: Sequence[str]) -> DataFrame:
    """``(*by, month, value)``: the mean per group and ``month_number``; null and non-finite values are skipped, as are null dates and groups."""
    keys = [col(b).alias(b) for b in by]
    values = df.select(*keys, month_number(col(date)).alias("month"), clean_value(df, column).alias(VALUE))
    return values.dropna().groupBy(*by, "month").agg(F.avg(VALUE).alias(VALUE))


def decline_forecast(monthly: DataFrame, by: Sequence[str], start: int, months: int = 12) -> DataFrame:
    """``(*by, month, forecast)`` for the ``months`` from ``start`` on, from earlier months alone. Forecasts are finite and never below 0."""
    past = monthly.where(F.col("month") < start).withColumn("month", F.col("month") - start)
    # One row per month at most, so a group is small.
    latest = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("month"))) <= LEVEL_MONTHS
    slope = F.coalesce(F.regr_slope(F.when(F.col(VALUE) > 0, F.ln(VALUE)), "month"), F.lit(0.0))
    slopes = past.groupBy(*by).agg(F.greatest(F.lit(-STEEPEST), F.least(F.lit(STEEPEST), slope)).alias("slope"))
    recent = past.withColumn("latest", latest).where("latest").join(slopes, list(by))
    # Months are counted back from the latest one with a value, so that groups that ended long ago stay in range.
    last = recent.groupBy(*by).agg(F.max("month").alias("last"))
    curve = F.exp(F.col("slope") * (F.col("month") - F.col("last")))
    level = recent.join(last, list(by)).groupBy(*by, "slope", "last").agg((F.sum(VALUE) / F.sum(curve)).alias("level"))
    ahead = level.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    forecast = F.greatest(F.lit(0.0), F.col("level") * F.exp(F.col("slope") * F.least(F.col("month") - F.col("last"), F.lit(240))))
    return ahead.select(*by, (F.col("month") + start).alias("month"), forecast.alias("forecast"))


def forecast_with_backtest(df: DataFrame, date: str, column: str, by: Sequence[str], year: int, least_months: int = 24) -> DataFrame:
    """``(*by, month, kind, forecast, actual)``: a forecast for the year after ``year``, and as a test of the method one for ``year`` itself from
    earlier values only, next to what came. Groups with values in fewer than ``least_months`` months before ``year`` are left out."""
    by, first = list(by), year * 12
    monthly = monthly_means(df, date, column, by)
    known = monthly.where(F.col("month") < first).groupBy(*by).count().where(F.col("count") >= least_months)
    monthly = monthly.join(known.select(*by), by, "left_semi")
    actual = monthly.withColumnRenamed(VALUE, "actual")
    backtest = decline_forecast(monthly, by, first).join(actual, [*by, "month"], "left").withColumn("kind", F.lit("backtest"))
    ahead = decline_forecast(monthly, by, first + 12).withColumns({"actual": F.lit(None).cast("double"), "kind": F.lit("forecast")})
    month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month")
    return backtest.unionByName(ahead).select(*by, month, "kind", "forecast", "actual")
