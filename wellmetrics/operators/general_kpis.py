"""The five general KPIs of any table for every group of any columns, as one long result.

They describe measures, a date and text columns whatever these stand for: summary, correlations, distribution, trend and most
frequent values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmetrics.functions import col
from wellmetrics.operators import categories, correlation, histogram, stats, trends
from wellmetrics.operators.common import COLUMN, VALUE

SUMMARY, CORRELATIONS, DISTRIBUTION, TREND, COUNTS = KPIS = (
    "ResumenEstadístico", "MatrizCorrelación", "DistribuciónNumérica", "TendenciaTemporal", "ConteoPorCategoría",
)


def _long(result: DataFrame, kpi: str, by: Sequence[str], metrics: Sequence[str], label: Column | None = None) -> DataFrame:
    """``(*by, kpi, column_name, label, metric, value)``: a row per metric of every row; true counts as 1 and false as 0."""
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    label = F.lit("") if label is None else label.cast("string")
    return result.select(*by, F.lit(kpi).alias("kpi"), COLUMN, label.alias("label"), F.inline(F.array(*entries)))


def general_kpis(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    date: str,
    texts: Sequence[str],
    kpis: Sequence[str] = KPIS,
) -> DataFrame:
    """The chosen ``kpis`` for each group of the columns ``by``: ``(*by, kpi, column_name, label, metric, value)``.

    ``label`` tells rows of one column apart: the other column of a correlation, a bin's number, a bucket's last day or a text value; else
    it is empty. Rows with a null group column are left out; metrics without a value keep their row.
    """
    by, unknown = list(by), set(kpis) - set(KPIS)
    if unknown:
        raise ValueError(f"unknown KPI: {', '.join(sorted(unknown))}")
    parts = []
    if SUMMARY in kpis:
        summary = stats.grouped_summary(df, measures, by)
        parts.append(_long(summary, SUMMARY, by, [c for c in summary.columns if c not in (*by, COLUMN)]))
    if CORRELATIONS in kpis:
        pairs = correlation.grouped_correlation(df, measures, by).withColumnRenamed("column_x", COLUMN)
        parts.append(_long(pairs, CORRELATIONS, by, ["r"], F.col("column_y")))
    if DISTRIBUTION in kpis:
        for measure in measures:
            bins = histogram.grouped_distribution(df, measure, by).withColumn(COLUMN, F.lit(measure))
            shape = ["n", "mean", "std", "skewness", "kurtosis"]
            parts.append(_long(bins.where("bin = 0"), DISTRIBUTION, by, shape))
            parts.append(_long(bins, DISTRIBUTION, by, ["lower", "upper", "count"], F.col("bin")))
    if TREND in kpis:
        fits = ["buckets", "slope", "intercept", "r2", "strength", "p_value", "significant"]
        parts.append(_long(trends.grouped_trends(df, date, measures, by), TREND, by, fits))
        buckets = trends.resample(df, date, measures, by)
        parts.append(_long(buckets, TREND, by, ["mean"], F.date_format("bucket", "yyyy-MM-dd")))
    if COUNTS in kpis:
        counts = categories.grouped_top_categories(df, texts, by)
        parts.append(_long(counts, COUNTS, by, ["count", "pct"], F.col(VALUE)))
        for b in by:
            df = df.where(col(b).isNotNull())
        distinct = df.groupBy(*[col(b).alias(b) for b in by]).agg(F.lit(1).alias("_one"))
        distinct = distinct.select(*by, F.explode(F.array(*[F.lit(t) for t in texts])).alias(COLUMN))
        found = counts.where("rank = 1").select(*by, COLUMN, "distinct_count")
        distinct = distinct.join(found, [*by, COLUMN], "left").fillna(0, ["distinct_count"])
        parts.append(_long(distinct, COUNTS, by, ["distinct_count"]))
    return reduce(DataFrame.unionByName, parts)
