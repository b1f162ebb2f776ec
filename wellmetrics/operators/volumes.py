"""Produced volumes from readings that do not cover every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellmetrics.functions import col, month_label
from wellmetrics.operators.common import clean_value, require_columns


def monthly_volumes(readings: DataFrame, well: str = "well_id", date: str = "reading_date", rate: str = "oil_bbl") -> DataFrame:
    """``(well, month, volume, days, measured_days, cumulative)``: what each well produced, days between readings filled in.

    A day's rate is the mean of its readings. Between two days with readings it runs in a straight line; before a
    well's first and after its last there is none. Readings that are null, not finite, negative or dated before 1900 do not count.

    Each stretch between two readings adds its closed sum to every month it touches, so no row is made per day.
    Readings become one row per well and day first, which keeps a well in its window as small as the calendar.
    """
    require_columns(readings, [well, date, rate])
    value = clean_value(readings, rate)
    used = readings.where((value >= 0) & (F.year(col(date)) >= 1900))
    daily = used.groupBy(col(well).alias("well"), F.to_date(col(date)).alias("day")).agg(F.avg(value).alias("rate"))

    in_order = Window.partitionBy("well").orderBy("day")
    spans = daily.select("well", "day", "rate", F.lead("day").over(in_order).alias("next"), F.lead("rate").over(in_order).alias("next_rate"))
    spans = spans.select(
        "well", "day", "rate",
        F.coalesce(F.date_sub("next", 1), F.col("day")).alias("until"),
        F.coalesce((F.col("next_rate") - F.col("rate")) / F.datediff("next", "day"), F.lit(0.0)).alias("slope"),
    )
    months = F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    spans = spans.select("*", F.explode(months).alias("start"))
    first = F.datediff(F.greatest("day", "start"), "day")
    last = F.datediff(F.least("until", F.last_day("start")), "day")
    days = last - first + 1
    parts = spans.select(
        "well", "start", days.alias("days"), (F.col("day") >= F.col("start")).cast("long").alias("measured"),
        (days * (F.col("rate") + F.col("slope") * (first + last) / 2)).alias("volume"),
    )
    monthly = parts.groupBy("well", "start").agg(
        F.sum("volume").alias("volume"), F.sum("days").alias("days"), F.sum("measured").alias("measured_days")
    )
    so_far = Window.partitionBy("well").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        F.col("well").alias(well), month_label(F.col("start")).alias("month"), "volume", "days", "measured_days",
        F.sum("volume").over(so_far).alias("cumulative"),
    )
