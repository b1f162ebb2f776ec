"""Exploratory statistics of the stimulation job table: summaries with outliers, shape,
correlations, histograms and category frequencies."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from wellmetrics.operators import categories, correlation, histogram, stats
from wellmetrics.operators.common import double_columns, string_columns
from wellmetrics.plans.sqltext import csv, fin
from wellmetrics.plans.tables import JOB_MEASURES, JOB_TEXT, jobs

SUMMARY_COLUMNS = ("cost_usd", "qo_before", "qo_after", "total_fluid_m3", "reaction_hours")
SHAPE_COLUMNS = ("qo_before", "qo_after", "cost_usd", "reaction_hours", "base_depth")
MATRIX_COLUMNS = ("cost_usd", "total_fluid_m3", "acid_m3", "qo_before", "qo_after", "revenue_usd", "reaction_hours")
GROUPED_CORRELATION_COLUMNS = ("cost_usd", "qo_before", "qo_after", "revenue_usd")
CATEGORY_COLUMNS = ("intervention_type", "well_category", "company", "sensor_nodal")


def _long_sql(cols, by: str = "", where: str = "") -> str:
    """Reference SQL for the long form (nulls kept) of finite values."""
    keys = f"{by}, " if by else ""
    return (
        f"(SELECT * FROM (SELECT {keys}{csv(f'{fin(c)} AS {c}' for c in cols)} "
        f"FROM stimulation_jobs {where}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({csv(cols)})))"
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and quartiles of every measure column of the job table."""
    df = jobs(spark, data_dir)
    return stats.describe(df, double_columns(df))


DESCRIBE_COLUMNS_SQL = f"""
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {_long_sql(JOB_MEASURES)} GROUP BY column_name
"""


def summary_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics with 1.5-IQR outlier counts for five job measures."""
    return stats.summary_with_outliers(jobs(spark, data_dir), SUMMARY_COLUMNS)


def _summary_sql(cols, by: str = "", pct_of_rows: bool = False) -> str:
    where = f"WHERE {by} IS NOT NULL" if by else ""
    keys = f"{by}, " if by else ""
    join = f"USING ({by}, column_name)" if by else "USING (column_name)"
    pct = ("CASE WHEN s.rows > 0 THEN 100.0 * coalesce(o.outliers, 0) / s.rows ELSE 0 END"
           if pct_of_rows else
           "CASE WHEN s.count > 0 THEN 100.0 * coalesce(o.outliers, 0) / s.count END")
    return f"""
WITH l AS (SELECT * FROM {_long_sql(cols, by, where)}),
s AS (SELECT {keys}column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max, count(*) AS rows
      FROM l GROUP BY ALL),
o AS (SELECT {keys}column_name, count(*) AS outliers, min(value) AS outlier_min, max(value) AS outlier_max
      FROM l JOIN s {join}
      WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) GROUP BY ALL)
SELECT {keys}column_name, count, mean, std, min, q1, median, q3, max, rows - count AS nulls,
       coalesce(o.outliers, 0) AS outliers, {pct} AS outlier_pct, outlier_min, outlier_max
FROM s LEFT JOIN o {join}
"""


SUMMARY_WITH_OUTLIERS_SQL = _summary_sql(SUMMARY_COLUMNS)


def grouped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier summary of cost and post-job rate per well category, with fences per group."""
    return stats.grouped_summary(jobs(spark, data_dir), ["cost_usd", "qo_after"], ["well_category"])


GROUPED_SUMMARY_SQL = _summary_sql(("cost_usd", "qo_after"), "well_category", pct_of_rows=True)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, spread, extremes, skewness and kurtosis of five job measures."""
    return stats.distribution_shape(jobs(spark, data_dir), SHAPE_COLUMNS)


DISTRIBUTION_SHAPE_SQL = f"""
WITH l AS (SELECT * FROM {_long_sql(SHAPE_COLUMNS)}),
m AS (SELECT column_name, count(value) AS n, avg(value) AS mean FROM l GROUP BY column_name),
c AS (SELECT column_name, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
             avg(power(value - mean, 4)) AS m4, quantile_cont(value, 0.5) AS median,
             stddev_samp(value) AS std, min(value) AS min, max(value) AS max
      FROM l JOIN m USING (column_name) GROUP BY column_name)
SELECT column_name, n, mean, median, std, min, max,
       CASE WHEN n > 2 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN n > 2 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN c USING (column_name)
"""


def group_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sum and count of cost and post-job rate for the first ten leases in key order."""
    out = stats.group_overview(jobs(spark, data_dir), "lease", ["cost_usd", "qo_after"], 10)
    return out.select(
        "lease", "cost_usd_mean", "cost_usd_sum", "cost_usd_count",
        "qo_after_mean", "qo_after_sum", "qo_after_count",
    ).toDF("lease", "cost_mean", "cost_sum", "cost_count", "qo_after_mean", "qo_after_sum", "qo_after_count")


GROUP_OVERVIEW_SQL = f"""
SELECT lease, avg({fin('cost_usd')}) AS cost_mean, coalesce(sum({fin('cost_usd')}), 0)::DOUBLE AS cost_sum,
       count({fin('cost_usd')}) AS cost_count, avg({fin('qo_after')}) AS qo_after_mean,
       coalesce(sum({fin('qo_after')}), 0)::DOUBLE AS qo_after_sum, count({fin('qo_after')}) AS qo_after_count
FROM stimulation_jobs WHERE lease IS NOT NULL GROUP BY lease ORDER BY lease LIMIT 10
"""


def _pairs_sql(cols, pairs, by: str = "") -> str:
    """Reference SQL: one row per group and pair with r, null when undefined."""
    where = f"WHERE {by} IS NOT NULL" if by else ""
    keys = f"{by}, " if by else ""
    parts = []
    for x, y in pairs:
        sxx, syy, sxy, n = (f"regr_{k}({fin(y)}, {fin(x)})" for k in ("sxx", "syy", "sxy", "count"))
        r = (f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 "
             f"THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END")
        parts.append(f"SELECT {keys}'{x}' AS column_x, '{y}' AS column_y, {r} AS r "
                     f"FROM stimulation_jobs {where} {'GROUP BY ' + by if by else ''}")
    return " UNION ALL ".join(parts)


def _matrix_sql(cols) -> str:
    pairs = [(c, c) for c in cols] + list(combinations(cols, 2))
    return (f"WITH p AS ({_pairs_sql(cols, pairs)}) "
            f"SELECT column_x, column_y, coalesce(r, 0.0) AS r FROM p "
            f"UNION ALL SELECT column_y, column_x, coalesce(r, 0.0) FROM p WHERE column_x <> column_y")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of seven job measures; undefined cells are 0."""
    return correlation.correlation_matrix(jobs(spark, data_dir), MATRIX_COLUMNS)


CORRELATION_MATRIX_SQL = _matrix_sql(MATRIX_COLUMNS)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-diagonal correlations of the seven measures, both directions, ranked by strength."""
    return correlation.correlation_pairs(jobs(spark, data_dir), MATRIX_COLUMNS)


CORRELATION_PAIRS_SQL = f"""
SELECT column_x, column_y, r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC, column_x, column_y) AS INTEGER) AS rank
FROM ({_matrix_sql(MATRIX_COLUMNS)}) WHERE column_x <> column_y
"""


def grouped_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intervention type, correlations among four measures above 0.1, ranked."""
    return correlation.grouped_correlation(
        jobs(spark, data_dir), GROUPED_CORRELATION_COLUMNS, ["intervention_type"], 0.1, 4
    )


GROUPED_CORRELATION_SQL = f"""
WITH p AS (SELECT intervention_type, column_x, column_y,
                  coalesce(round_even(r, 4), 0.0) AS r
           FROM ({_pairs_sql(GROUPED_CORRELATION_COLUMNS, list(combinations(GROUPED_CORRELATION_COLUMNS, 2)), 'intervention_type')}))
SELECT intervention_type, column_x, column_y, r,
       CAST(row_number() OVER (PARTITION BY intervention_type ORDER BY abs(r) DESC, column_x, column_y) AS INTEGER) AS rank
FROM p WHERE abs(r) > 0.1
"""


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job measure, the others it correlates with beyond 0.7 in absolute value."""
    df = jobs(spark, data_dir)
    return correlation.strong_correlations(df, double_columns(df), 0.7)


STRONG_CORRELATIONS_SQL = f"""
WITH p AS ({_pairs_sql(JOB_MEASURES, list(combinations(JOB_MEASURES, 2)))})
SELECT column_x AS column_name, column_y AS other, r FROM p WHERE abs(r) > 0.7
UNION ALL
SELECT column_y, column_x, r FROM p WHERE abs(r) > 0.7
"""


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest correlations among all job measures, each pair once."""
    df = jobs(spark, data_dir)
    return correlation.top_correlations(df, double_columns(df), 5)


TOP_CORRELATIONS_SQL = f"""
WITH p AS ({_pairs_sql(JOB_MEASURES, list(combinations(JOB_MEASURES, 2)))}),
t AS (SELECT *, row_number() OVER (ORDER BY abs(r) DESC, column_x, column_y) AS rank FROM p WHERE r IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, column_x, column_y, r FROM t WHERE rank <= 5
"""


def fixed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the pre-job oil rate and of cost."""
    return histogram.histogram(jobs(spark, data_dir), ["qo_before", "cost_usd"], 10)


def _bins_sql(bounds_cte: str, keys: str = "") -> str:
    """Reference SQL counting values per bin with the edge-corrected index."""
    on = " AND ".join([f"l.{k} = b.{k}" for k in keys.split(", ") if k] + ["l.column_name = b.column_name"])
    return f"""
b AS ({bounds_cte}),
e AS (SELECT b.*, g.bin FROM b, generate_series(0, b.k - 1) AS g(bin)),
x AS (SELECT l.*, b.lo, b.hi, b.k,
             least(greatest(floor((l.value - b.lo) / (b.hi - b.lo) * b.k), 0), b.k - 1)::INTEGER AS i0
      FROM l JOIN b ON {on} WHERE l.value IS NOT NULL),
y AS (SELECT *, CASE WHEN value < lo + i0 * ((hi - lo) / k) THEN i0 - 1
                     WHEN i0 < k - 1 AND value >= lo + (i0 + 1) * ((hi - lo) / k) THEN i0 + 1
                     ELSE i0 END AS bin FROM x),
c AS (SELECT {keys}{', ' if keys else ''}column_name, bin, count(*) AS count FROM y GROUP BY ALL)
"""


FIXED_HISTOGRAM_SQL = f"""
WITH l AS (SELECT * FROM {_long_sql(('qo_before', 'cost_usd'))}),
s AS (SELECT column_name, min(value) AS col_min, max(value) AS col_max, avg(value) AS col_mean,
             quantile_cont(value, 0.5) AS col_median FROM l WHERE value IS NOT NULL GROUP BY column_name),
{_bins_sql("SELECT column_name, CASE WHEN col_min = col_max THEN col_min - 0.5 ELSE col_min END AS lo, "
           "CASE WHEN col_min = col_max THEN col_max + 0.5 ELSE col_max END AS hi, 10 AS k FROM s")}
SELECT e.column_name, CAST(e.bin AS INTEGER) AS bin, e.lo + e.bin * ((e.hi - e.lo) / e.k) AS lower,
       CASE WHEN e.bin + 1 = e.k THEN e.hi ELSE e.lo + (e.bin + 1) * ((e.hi - e.lo) / e.k) END AS upper,
       coalesce(c.count, 0) AS count, s.col_min, s.col_max, s.col_mean, s.col_median
FROM e LEFT JOIN c USING (column_name, bin) JOIN s USING (column_name)
"""


def auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-bin histograms of pre-job rate, reaction time and cost."""
    return histogram.auto_histogram(jobs(spark, data_dir), ["qo_before", "reaction_hours", "cost_usd"])


def _auto_bounds_sql(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return (
        f"SELECT {k}column_name, lo, hi, CASE WHEN mx = mn THEN 1 ELSE least(ceil((mx - mn) / "
        f"CASE WHEN iqr = 0 THEN st ELSE least(fd, st) END), 10000) END::INTEGER AS k FROM ("
        f"SELECT {k}column_name, min(value) AS mn, max(value) AS mx, "
        f"CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, "
        f"CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi, "
        f"quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, "
        f"2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) * power(count(value), -1.0 / 3) AS fd, "
        f"(max(value) - min(value)) / (log2(count(value)) + 1) AS st "
        f"FROM l WHERE value IS NOT NULL GROUP BY ALL)"
    )


AUTO_HISTOGRAM_SQL = f"""
WITH l AS (SELECT * FROM {_long_sql(('qo_before', 'reaction_hours', 'cost_usd'))}),
{_bins_sql(_auto_bounds_sql())}
SELECT e.column_name, e.k AS bins, CAST(e.bin AS INTEGER) AS bin,
       e.lo + e.bin * ((e.hi - e.lo) / e.k) AS lower,
       CASE WHEN e.bin + 1 = e.k THEN e.hi ELSE e.lo + (e.bin + 1) * ((e.hi - e.lo) / e.k) END AS upper,
       (lower + upper) / 2 AS center, coalesce(c.count, 0) AS count
FROM e LEFT JOIN c USING (column_name, bin)
"""


def grouped_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-bin histogram and shape of the post-job oil rate per service company."""
    return histogram.grouped_distribution(jobs(spark, data_dir), "qo_after", ["company"])


GROUPED_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT * FROM {_long_sql(('qo_after',), 'company', 'WHERE company IS NOT NULL')}),
m AS (SELECT company, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM l GROUP BY company),
c2 AS (SELECT company, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
              avg(power(value - mean, 4)) AS m4 FROM l JOIN m USING (company) GROUP BY company),
shape AS (SELECT company, n, mean, std,
                 CASE WHEN n = 0 THEN 0 WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
                 CASE WHEN n = 0 THEN 0 WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
          FROM m LEFT JOIN c2 USING (company)),
{_bins_sql(_auto_bounds_sql('company'), 'company')},
h AS (SELECT e.company, e.k AS bins, CAST(e.bin AS INTEGER) AS bin,
             e.lo + e.bin * ((e.hi - e.lo) / e.k) AS lower,
             CASE WHEN e.bin + 1 = e.k THEN e.hi ELSE e.lo + (e.bin + 1) * ((e.hi - e.lo) / e.k) END AS upper,
             coalesce(c.count, 0) AS count
      FROM e LEFT JOIN c USING (company, column_name, bin))
SELECT shape.company, coalesce(h.bins, 1) AS bins, coalesce(h.bin, 0) AS bin, coalesce(h.lower, 0) AS lower,
       coalesce(h.upper, 1) AS upper, coalesce((h.lower + h.upper) / 2, 0.5) AS center, coalesce(h.count, 0) AS count,
       n, mean, std, skewness, kurtosis
FROM shape LEFT JOIN h USING (company)
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of four text columns, with shares and distinct counts."""
    return categories.category_counts(jobs(spark, data_dir), CATEGORY_COLUMNS)


def _text_long_sql(cols, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    where = f"WHERE {by} IS NOT NULL" if by else ""
    return (f"(SELECT * FROM (SELECT {keys}{csv(cols)} FROM stimulation_jobs {where}) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({csv(cols)})))")


CATEGORY_COUNTS_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS count FROM {_text_long_sql(CATEGORY_COLUMNS)}
           WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, 100.0 * count / sum(count) OVER (PARTITION BY column_name) AS pct,
       sum(count) OVER (PARTITION BY column_name)::BIGINT AS total,
       count(*) OVER (PARTITION BY column_name) AS distinct_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null intervention types, for filter menus."""
    return categories.distinct_values(jobs(spark, data_dir), "intervention_type")


DISTINCT_VALUES_SQL = "SELECT DISTINCT intervention_type FROM stimulation_jobs WHERE intervention_type IS NOT NULL"


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of every text column of the job table."""
    df = jobs(spark, data_dir)
    return categories.top_categories(df, string_columns(df), 10)


TOP_CATEGORIES_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS count FROM {_text_long_sql(JOB_TEXT)}
           WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 10
"""


def grouped_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the twenty most frequent intervention types and companies."""
    return categories.grouped_top_categories(
        jobs(spark, data_dir), ["intervention_type", "company"], ["region"], 20
    )


GROUPED_TOP_CATEGORIES_SQL = f"""
WITH g AS (SELECT region, count(*) AS rows FROM stimulation_jobs WHERE region IS NOT NULL GROUP BY region),
c AS (SELECT region, column_name, value, count(*) AS count
      FROM {_text_long_sql(('intervention_type', 'company'), 'region')} WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region, column_name ORDER BY count DESC, value) AS rank,
             count(*) OVER (PARTITION BY region, column_name) AS distinct_count FROM c)
SELECT region, column_name, CAST(rank AS INTEGER) AS rank, value, count, 100.0 * count / g.rows AS pct, distinct_count
FROM r JOIN g USING (region) WHERE rank <= 20
"""


def job_cost_outliers_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows whose cost lies outside their service company's 1.5-IQR fences, for contract
    review."""
    out = stats.outlier_rows(jobs(spark, data_dir), "cost_usd", ["company"], ["job_id", "file_id", "source_row"])
    return out.select("company", "job_id", "file_id", "source_row", "cost_usd", "low_fence", "high_fence")


JOB_COST_OUTLIERS_BY_COMPANY_SQL = f"""
WITH v AS (SELECT company, job_id, file_id, source_row, {fin('cost_usd')} AS cost_usd
           FROM stimulation_jobs WHERE company IS NOT NULL),
f AS (SELECT company, quantile_cont(cost_usd, 0.25) - 1.5 * (quantile_cont(cost_usd, 0.75) - quantile_cont(cost_usd, 0.25)) AS low_fence,
             quantile_cont(cost_usd, 0.75) + 1.5 * (quantile_cont(cost_usd, 0.75) - quantile_cont(cost_usd, 0.25)) AS high_fence
      FROM v GROUP BY company)
SELECT v.company, job_id, file_id, source_row, cost_usd, low_fence, high_fence
FROM v JOIN f USING (company) WHERE cost_usd < low_fence OR cost_usd > high_fence
"""
