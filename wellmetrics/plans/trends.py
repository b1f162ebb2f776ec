"""Time series of jobs and readings: monthly figures, adaptive buckets, trends and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmetrics.operators import trends
from wellmetrics.plans.sqltext import fin
from wellmetrics.plans.tables import jobs, readings, runs


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, min, max and count of cost and post-job rate by job date."""
    return trends.monthly_stats(jobs(spark, data_dir), "job_date", ["cost_usd", "qo_after"])


MONTHLY_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, strftime(job_date, '%Y-%m') AS month, avg({fin(c)}) AS mean,
       min({fin(c)}) AS min, max({fin(c)}) AS max, count({fin(c)}) AS count
FROM stimulation_jobs WHERE job_date IS NOT NULL AND {fin(c)} IS NOT NULL GROUP BY month"""
    for c in ("cost_usd", "qo_after")
)


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month for each date column of the job table."""
    return trends.monthly_counts(jobs(spark, data_dir))


MONTHLY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, strftime({c}, '%Y-%m') AS month, count(*) AS count "
    f"FROM stimulation_jobs WHERE {c} IS NOT NULL GROUP BY month"
    for c in ("job_date", "loaded_at")
)


def adaptive_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean oil and water cut per calendar bucket sized by the readings' time span."""
    return trends.adaptive_resample(readings(spark, data_dir), "reading_date", ["oil_bbl", "water_cut_pct"])


def _grain_sql(span: str) -> str:
    return (f"CASE WHEN {span} <= 30 THEN 'daily' WHEN {span} <= 180 THEN 'weekly' "
            f"WHEN {span} <= 730 THEN 'monthly' ELSE 'yearly' END")


def _bucket_sql(ts: str, grain: str) -> str:
    return (f"CASE {grain} WHEN 'daily' THEN CAST({ts} AS DATE) "
            f"WHEN 'weekly' THEN CAST(date_trunc('week', {ts}) AS DATE) + 6 "
            f"WHEN 'monthly' THEN last_day(CAST({ts} AS DATE)) "
            f"ELSE make_date(year({ts}), 12, 31) END")


ADAPTIVE_RESAMPLE_SQL = f"""
WITH s AS (SELECT floor(epoch(max(reading_date) - min(reading_date)) / 86400) AS span
           FROM well_readings WHERE reading_date IS NOT NULL),
g AS (SELECT {_grain_sql('span')} AS grain FROM s),
l AS (SELECT * FROM (SELECT reading_date, {fin('oil_bbl')} AS oil_bbl, {fin('water_cut_pct')} AS water_cut_pct
                     FROM well_readings WHERE reading_date IS NOT NULL)
      UNPIVOT (value FOR column_name IN (oil_bbl, water_cut_pct)))
SELECT column_name, grain, {_bucket_sql('reading_date', 'grain')} AS bucket, avg(value) AS mean, count(value) AS count
FROM l, g GROUP BY ALL
"""


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly linear trend of cost and reported rate change, with significance."""
    out = trends.linear_trend(jobs(spark, data_dir), "job_date", ["cost_usd", "qo_diff"], "month")
    return out.drop("r")


def grouped_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, the oil production trend over buckets sized by the field's own span."""
    return trends.grouped_trend(readings(spark, data_dir), "reading_date", "oil_bbl", ["field"])


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted monthly trend line of the post-job oil rate with a strength label."""
    return trends.trend_line(jobs(spark, data_dir), "job_date", "qo_after")


TREND_LINE_SQL = f"""
WITH b AS (SELECT strftime(job_date, '%Y-%m') AS month, avg({fin('qo_after')}) AS mean FROM stimulation_jobs
           WHERE job_date IS NOT NULL AND {fin('qo_after')} IS NOT NULL GROUP BY month),
p AS (SELECT month, mean, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS x FROM b),
f AS (SELECT regr_slope(mean, x) AS slope, regr_intercept(mean, x) AS intercept, count(*) AS n,
             CASE WHEN regr_syy(mean, x) > 0 THEN regr_sxy(mean, x) / sqrt(regr_sxx(mean, x) * regr_syy(mean, x))
                  ELSE 0 END AS r FROM p)
SELECT month, x, mean, CASE WHEN n >= 2 THEN intercept + slope * x END AS fitted,
       CASE WHEN n < 2 THEN NULL WHEN abs(r) > 0.7 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' ELSE 'weak' END AS label
FROM p, f
"""


def total_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total job rows with counts per month of the job date."""
    return trends.total_activities(jobs(spark, data_dir), "job_date")


TOTAL_ACTIVITIES_SQL = """
SELECT true AS is_total, NULL AS month, count(*) AS count FROM stimulation_jobs
UNION ALL
SELECT false, strftime(job_date, '%Y-%m'), count(*) FROM stimulation_jobs WHERE job_date IS NOT NULL GROUP BY 2
"""


def activity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in monthly job counts from the first to the last month with jobs."""
    return trends.activity_change(jobs(spark, data_dir), "job_date")


ACTIVITY_CHANGE_SQL = """
WITH m AS (SELECT strftime(job_date, '%Y-%m') AS month, count(*) AS n FROM stimulation_jobs
           WHERE job_date IS NOT NULL GROUP BY month)
SELECT min(month) AS first_month, max(month) AS last_month, arg_min(n, month) AS first_count,
       arg_max(n, month) AS last_count,
       100.0 * (arg_max(n, month) - arg_min(n, month)) / arg_min(n, month) AS change_pct, avg(n) AS mean_count
FROM m HAVING count(*) >= 2
"""


def chunk_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footage trend of drilling runs read without dates: means of twelve equal runs of rows."""
    return trends.chunk_means(runs(spark, data_dir), "footage_ft", ["run_id"], 12)


CHUNK_MEANS_SQL = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY run_id) - 1 AS pos, {fin('footage_ft')} AS v FROM drilling_runs),
s AS (SELECT greatest(count(*) // 12, 1) AS size FROM drilling_runs),
c AS (SELECT CAST(pos // size AS INTEGER) AS chunk, v FROM p, s)
SELECT chunk, count(*) AS rows, avg(v) AS mean FROM c WHERE chunk < 12 GROUP BY chunk
"""
