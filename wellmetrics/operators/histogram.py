"""Equal-width histograms with NumPy's binning rule, fixed or automatic bin counts, and the
per-group distribution report.

Bins are computed on executors: per-column bounds come from one aggregate, each value gets its
bin index from a closed-form expression with an edge correction, and a count per bin follows.
Empty bins come from ``sequence(0, k - 1)`` joined to the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmetrics.operators.common import COLUMN, VALUE, grouped_stats, long_form, numeric_columns
from wellmetrics.operators.stats import shape_moments

def _v():
    return F.col(VALUE)


def edge(i: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Left edge of bin ``i``: ``lo + i * ((hi - lo) / k)``, and exactly ``hi`` for ``i = k``."""
    return F.when(i == k, hi).otherwise(lo + i * ((hi - lo) / k))


def bin_index(x: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Bin of ``x`` such that ``edge(i) <= x < edge(i + 1)``, the last bin closed on the right."""
    raw = F.floor((x - lo) / (hi - lo) * k).cast("int")
    i0 = F.least(F.greatest(raw, F.lit(0)), k - 1)
    return (
        F.when(x < edge(i0, lo, hi, k), i0 - 1)
        .when((i0 < k - 1) & (x >= edge(i0 + 1, lo, hi, k)), i0 + 1)
        .otherwise(i0)
    )


def _bounds(stats: DataFrame) -> DataFrame:
    constant = F.col("_min") == F.col("_max")
    return stats.withColumns(
        {
            "_lo": F.when(constant, F.col("_min") - 0.5).otherwise(F.col("_min")),
            "_hi": F.when(constant, F.col("_max") + 0.5).otherwise(F.col("_max")),
        }
    )


def auto_bin_count(n: Column, lo: Column, hi: Column, q1: Column, q3: Column, max_bins: int) -> Column:
    """The smaller of the Freedman-Diaconis and Sturges widths (Sturges alone when the IQR is 0);
    ``ceil(range / width)`` bins, capped at ``max_bins``; one bin for a constant column."""
    rng = hi - lo
    iqr = q3 - q1
    fd = 2.0 * iqr * F.pow(n.cast("double"), F.lit(-1.0 / 3.0))
    sturges = rng / (F.log2(n.cast("double")) + 1.0)
    width = F.when(iqr == 0, sturges).otherwise(F.least(fd, sturges))
    return F.when(rng == 0, F.lit(1)).otherwise(
        F.least(F.ceil(rng / width), F.lit(max_bins)).cast("int")
    )


def _binned_counts(values: DataFrame, bounds: DataFrame, keys: list[str], small: bool) -> DataFrame:
    """Rows ``(*keys, bin, lower, upper, count)`` with every bin 0..k-1 present."""
    b = bounds.select(*keys, "_lo", "_hi", "_k")
    joined = values.join(F.broadcast(b) if small else b, keys)
    counts = joined.groupBy(*keys, bin_index(_v(), F.col("_lo"), F.col("_hi"), F.col("_k")).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    all_bins = b.select(*keys, "_lo", "_hi", "_k", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin"))
    lo, hi, k, i = F.col("_lo"), F.col("_hi"), F.col("_k"), F.col("bin")
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        edge(i, lo, hi, k).alias("lower"),
        edge(i + 1, lo, hi, k).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "_k",
    )


def histogram(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins over each column's ``[min, max]`` (``+/-0.5`` for a constant
    column). Rows ``(column_name, bin, lower, upper, count, col_min, col_max, col_mean,
    col_median)``; a column with no values has no rows."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    values = long_form(df, cols).where(_v().isNotNull())
    aggs = [F.min(_v()).alias("_min"), F.max(_v()).alias("_max"), F.avg(_v()).alias("col_mean")]
    stats = grouped_stats(values, [COLUMN], aggs, VALUE, (0.5,), ("col_median",))
    bounds = _bounds(stats).withColumn("_k", F.lit(bins))
    hist = _binned_counts(values, bounds, [COLUMN], small=True)
    return hist.join(F.broadcast(stats), COLUMN).select(
        COLUMN,
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        "count",
        F.col("_min").alias("col_min"),
        F.col("_max").alias("col_max"),
        "col_mean",
        "col_median",
    )


def auto_histogram(
    df: DataFrame, cols: Sequence[str] | None = None, max_bins: int = 10000, by: Sequence[str] = ()
) -> DataFrame:
    """Histogram with an automatic bin count per column (and group): rows
    ``(*by, column_name, bins, bin, lower, upper, center, count)``."""
    by = list(by)
    cols = list(cols) if cols is not None else numeric_columns(df)
    src = df
    for b in by:
        src = src.where(F.col(b).isNotNull())
    values = long_form(src, cols, by).where(_v().isNotNull())
    keys = [*by, COLUMN]
    aggs = [F.count(_v()).alias("_n"), F.min(_v()).alias("_min"), F.max(_v()).alias("_max")]
    stats = grouped_stats(values, keys, aggs, VALUE, (0.25, 0.75), ("_q1", "_q3"))
    bounds = _bounds(stats)
    bounds = bounds.withColumn(
        "_k", auto_bin_count(F.col("_n"), F.col("_min"), F.col("_max"), F.col("_q1"), F.col("_q3"), max_bins)
    )
    hist = _binned_counts(values, bounds, keys, small=not by)
    return hist.select(
        *keys,
        F.col("_k").cast("int").alias("bins"),
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        ((F.col("lower") + F.col("upper")) / 2).alias("center"),
        "count",
    )


def grouped_distribution(df: DataFrame, column: str, by: Sequence[str], max_bins: int = 10000) -> DataFrame:
    """Per group: the automatic-bin histogram of ``column`` from the group's own values, and on
    every row the group's n, mean, sample std, skewness and excess kurtosis. Shape statistics
    are 0 for a group without values and null when its variance is 0. A group without values
    has one empty bin from 0 to 1."""
    by = list(by)
    src = df
    for b in by:
        src = src.where(F.col(b).isNotNull())
    values = long_form(src, [column], by)
    shape = values.groupBy(*by).agg(*shape_moments())
    shape = shape.select(
        *by,
        "n",
        "mean",
        "std",
        F.when(F.col("n") == 0, 0.0).when(F.col("_m2") > 0, F.col("_skew")).alias("skewness"),
        F.when(F.col("n") == 0, 0.0).when(F.col("_m2") > 0, F.col("_kurt")).alias("kurtosis"),
    )
    hist = auto_histogram(src, [column], max_bins, by).drop(COLUMN)
    out = shape.join(hist, by, "left")
    return out.select(
        *by,
        F.coalesce("bins", F.lit(1)).alias("bins"),
        F.coalesce("bin", F.lit(0)).alias("bin"),
        F.coalesce("lower", F.lit(0.0)).alias("lower"),
        F.coalesce("upper", F.lit(1.0)).alias("upper"),
        F.coalesce("center", F.lit(0.5)).alias("center"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
        "n",
        "mean",
        "std",
        "skewness",
        "kurtosis",
    )
