"""Daily production readings: current rows, monthly production, summaries and quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.functions import month_label
from wellmetrics.operators import current, kpis, profiling, stats, trends, volumes
from wellmetrics.operators.common import clean_value
from wellmetrics.plans.sqltext import fin, latest_first
from wellmetrics.plans.tables import READING_COLUMNS, readings
from wellmetrics.sources.storage import new_folder

# A reading's version order: latest arrival first, then the larger oil volume (NaN above
# numbers, null last).
READING_ORDER = ("recorded_at", "oil_bbl")


def current_readings(df: DataFrame) -> DataFrame:
    """One row per reading id: its latest delivered version."""
    return current.latest_rows(df, ["reading_id"], READING_ORDER)


def dedupe_well_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current readings table (late corrections applied, repeats collapsed) and
    return it as written."""
    path = new_folder(spark, "current_readings")
    current_readings(readings(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


_CURRENT_READINGS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY {latest_first(READING_ORDER, READING_COLUMNS, ("reading_id",))}) AS rn
  FROM well_readings) WHERE rn = 1
"""

DEDUPE_WELL_READINGS_SQL = _CURRENT_READINGS_SQL


def production_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum daily oil production at two decimals."""
    return kpis.production_analysis(readings(spark, data_dir), "oil_bbl", 2)


PRODUCTION_ANALYSIS_SQL = f"""
SELECT round_even(avg({fin('oil_bbl')}) * 100, 0) / 100 AS mean_oil,
       round_even(max({fin('oil_bbl')}) * 100, 0) / 100 AS max_oil,
       round_even(min({fin('oil_bbl')}) * 100, 0) / 100 AS min_oil
FROM well_readings
"""


def monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily oil production per calendar month, readings as delivered."""
    return kpis.monthly_production(readings(spark, data_dir), "reading_date", "oil_bbl")


MONTHLY_PRODUCTION_SQL = f"""
SELECT strftime(reading_date, '%Y-%m') AS month, avg({fin('oil_bbl')}) AS mean_oil, count(*) AS n
FROM well_readings WHERE reading_date IS NOT NULL AND {fin('oil_bbl')} IS NOT NULL GROUP BY month
"""


def monthly_production_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reading count and oil production per well, from current readings."""
    cur = current_readings(readings(spark, data_dir))
    oil = clean_value(cur, "oil_bbl")
    return cur.groupBy("well_id", month_label(F.col("reading_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(oil).alias("oil_count"),
        F.avg(oil).alias("oil_mean"),
        F.coalesce(F.sum(oil), F.lit(0.0)).alias("oil_sum"),
    )


MONTHLY_PRODUCTION_BY_WELL_SQL = f"""
SELECT well_id, strftime(reading_date, '%Y-%m') AS month, count(*) AS readings,
       count({fin('oil_bbl')}) AS oil_count, avg({fin('oil_bbl')}) AS oil_mean,
       coalesce(sum({fin('oil_bbl')}), 0)::DOUBLE AS oil_sum
FROM ({_CURRENT_READINGS_SQL}) GROUP BY ALL
"""


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of oil, water cut and pressure per field (mergeable sketches)."""
    return stats.approx_summary(
        readings(spark, data_dir), ["oil_bbl", "water_cut_pct", "pressure_psi"], ["field"], 1e-4
    )


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the readings with approximate distinct counts."""
    return profiling.approx_profile_columns(readings(spark, data_dir), 14)


def production_decline_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which wells are declining: per well, the least-squares trend of monthly mean oil over its
    current readings (months in order, gaps collapsed), with direction and significance."""
    cur = current_readings(readings(spark, data_dir))
    buckets = trends.monthly_buckets(cur, "reading_date", ["oil_bbl"], ["well_id"])
    fit = trends.fit_buckets(buckets, ["well_id", "column_name"])
    return fit.select(
        "well_id", "buckets", F.col("slope").alias("monthly_change"), "intercept", "r2", "direction",
        "p_value", "significant",
    )


def monthly_well_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oil each well produced per month and in total, with days between its readings filled in, for revenue and
    reserves reports."""
    # Versions of a reading that are equal in these columns give the same volumes.
    cur = current_readings(readings(spark, data_dir).select("reading_id", "well_id", "reading_date", "oil_bbl", "recorded_at"))
    return volumes.monthly_volumes(cur)


MONTHLY_WELL_VOLUMES_SQL = f"""
WITH d AS (SELECT well_id, CAST(reading_date AS DATE) AS day, avg(oil_bbl) AS rate FROM ({_CURRENT_READINGS_SQL})
           WHERE reading_date >= TIMESTAMP '1900-01-01' AND isfinite(oil_bbl) AND oil_bbl >= 0 GROUP BY ALL),
s AS (SELECT *, coalesce(lead(day) OVER w - day, 1) AS gap, coalesce(lead(rate) OVER w, rate) AS next_rate
      FROM d WINDOW w AS (PARTITION BY well_id ORDER BY day)),
e AS (SELECT *, unnest(range(gap)) AS i FROM s),
m AS (SELECT well_id, strftime(day + CAST(i AS INTEGER), '%Y-%m') AS month, sum(rate + (next_rate - rate) * i / gap) AS volume,
             count(*) AS days, count(*) FILTER (WHERE i = 0) AS measured_days
      FROM e GROUP BY ALL)
SELECT *, sum(volume) OVER (PARTITION BY well_id ORDER BY month) AS cumulative FROM m
"""
