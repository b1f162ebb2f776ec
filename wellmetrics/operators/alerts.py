"""Watching KPIs over time: their status against thresholds, and the periods in which it turns to warning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_alerts(values: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """``values`` with ``status``, ``previous_status`` and ``alert``.

    Each row carries its ``value`` and its thresholds: from ``optimal_low`` to ``optimal_high``, where both are set, it is optimal; else below
    ``warning_below`` or above ``warning_above`` a warning; else normal. Without a value there is no status. The previous status is that of
    the nearest earlier ``period`` of the same ``by`` that has one. An alert is a warning that does not follow a warning.
    """
    value = F.col("value")
    warning = F.coalesce(value < F.col("warning_below"), F.lit(False)) | F.coalesce(value > F.col("warning_above"), F.lit(False))
    status = F.when(value.isNull(), None).when(value.between(F.col("optimal_low"), F.col("optimal_high")), "optimal")
    earlier = Window.partitionBy(*by).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    out = values.withColumn("status", status.when(warning, "warning").otherwise("normal"))
    out = out.withColumn("previous_status", F.last("status", ignorenulls=True).over(earlier))
    follows = F.coalesce(F.col("previous_status") == "warning", F.lit(False))
    return out.withColumn("alert", F.coalesce(F.col("status") == "warning", F.lit(False)) & ~follows)
