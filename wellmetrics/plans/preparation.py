"""Preparing the job table: null rules, type coercion, date detection, filters and browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmetrics.operators import cleaning, filters, paging
from wellmetrics.plans.sqltext import csv, fin
from wellmetrics.plans.tables import JOB_IDS, JOB_MEASURES, JOB_TEXT, JOB_TIMESTAMPS, jobs, readings

# The combined filter request of the job browser.
JOB_FILTER = filters.FilterSpec(
    categorical={"lease": "Activo Banbreter", "Pozo": "X"},
    numerical={"qo_before": [50, 500], "reaction_hours": [1]},
    date={"job_date": ["2016-01-01", "2020-12-31"]},
)

_ALL_JOB_COLUMNS = csv(JOB_IDS + JOB_TEXT + JOB_TIMESTAMPS + JOB_MEASURES)


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job table with NaN, infinities and the text 'null' turned into real nulls."""
    return cleaning.clean_missing(jobs(spark, data_dir))


CLEAN_MISSING_VALUES_SQL = f"""
SELECT {csv(JOB_IDS + JOB_TIMESTAMPS)}, {csv(f"nullif({c}, 'null') AS {c}" for c in JOB_TEXT)},
       {csv(f"{fin(c)} AS {c}" for c in JOB_MEASURES)}
FROM stimulation_jobs
"""


def coerce_job_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-in report dates parsed to timestamps and text coordinates to numbers."""
    out = cleaning.coerce_types(jobs(spark, data_dir), numeric=["latitude", "longitude"], dates=["report_date"])
    return out.select(
        "job_id", "file_id", "source_row", "report_date",
        out["report_date_ts"].alias("report_ts"), "latitude", "latitude_num", "longitude", "longitude_num",
    )


def _date_text_sql(c: str) -> str:
    formats = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y", "%Y.%m.%d")
    return f"coalesce({csv(f'try_strptime(trim({c}), {chr(39)}{f}{chr(39)})' for f in formats)})"


def _decimal_text_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


COERCE_JOB_TYPES_SQL = f"""
SELECT job_id, file_id, source_row, report_date, {_date_text_sql('report_date')} AS report_ts,
       latitude, {_decimal_text_sql('latitude')} AS latitude_num,
       longitude, {_decimal_text_sql('longitude')} AS longitude_num
FROM stimulation_jobs
"""


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which timestamp and text columns of the job table hold dates."""
    return cleaning.detect_date_columns(jobs(spark, data_dir))


DETECT_DATE_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, true AS typed, count({c}) AS non_null, count({c}) AS parsed, "
     f"true AS is_date FROM stimulation_jobs" for c in JOB_TIMESTAMPS]
    + [f"SELECT '{c}', false, count({c}), count({_date_text_sql(c)}), false FROM stimulation_jobs"
       for c in JOB_TEXT]
)


def complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base depth and cost of the job rows where both are present."""
    return cleaning.complete_pairs(jobs(spark, data_dir), "base_depth", "cost_usd")


COMPLETE_PAIRS_SQL = f"""
SELECT base_depth, cost_usd FROM stimulation_jobs
WHERE {fin('base_depth')} IS NOT NULL AND {fin('cost_usd')} IS NOT NULL
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows of the intervention type 'Estimulación matricial', compared exactly."""
    return filters.filter_equals(jobs(spark, data_dir), {"intervention_type": "Estimulación matricial"})


FILTER_EQUALS_SQL = "SELECT * FROM stimulation_jobs WHERE intervention_type = 'Estimulación matricial'"


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows costing from 50,000 to 150,000 dollars."""
    return filters.filter_range(jobs(spark, data_dir), {"cost_usd": (50000, 150000)})


FILTER_RANGE_SQL = f"SELECT * FROM stimulation_jobs WHERE {fin('cost_usd')} BETWEEN 50000 AND 150000"


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows dated in the first half of 2018 (the end day counts from midnight only)."""
    return filters.filter_dates(jobs(spark, data_dir), {"job_date": ("2018-01-01", "2018-06-30")})


FILTER_DATES_SQL = """
SELECT * FROM stimulation_jobs
WHERE job_date BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-06-30 00:00:00'
"""


def apply_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job browser's combined request of value, range and date conditions."""
    return filters.apply_filters(jobs(spark, data_dir), JOB_FILTER)


_JOB_FILTER_SQL = f"""lease = 'Activo Banbreter' AND {fin('qo_before')} BETWEEN 50 AND 500
  AND job_date BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'"""

APPLY_FILTERS_SQL = f"SELECT * FROM stimulation_jobs WHERE {_JOB_FILTER_SQL}"


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows before and after the job browser's combined request."""
    return filters.filter_report(jobs(spark, data_dir), JOB_FILTER)


FILTER_REPORT_SQL = f"""
SELECT count(*) AS rows_before, count(*) FILTER (WHERE {_JOB_FILTER_SQL}) AS rows_after FROM stimulation_jobs
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred job rows by job id and load, made safe for JSON display."""
    return paging.preview(jobs(spark, data_dir), ["job_id", "loaded_at", "file_id", "source_row"], 100)


def _iso_sql(c: str) -> str:
    return (f"strftime({c}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")


PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY job_id, loaded_at, file_id, source_row) AS INTEGER) AS row_number,
       {csv(JOB_IDS + JOB_TEXT)}, {csv(f"{_iso_sql(c)} AS {c}" for c in JOB_TIMESTAMPS)},
       {csv(f"{fin(c)} AS {c}" for c in JOB_MEASURES)}
FROM (SELECT * FROM stimulation_jobs ORDER BY job_id, loaded_at, file_id, source_row LIMIT 100)
"""


def paginate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third page of a hundred production readings by reading id and arrival."""
    return paging.paginate(readings(spark, data_dir), ["reading_id", "recorded_at"], 200, 100)


PAGINATE_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY reading_id, recorded_at) + 200 AS row_number, *,
       (SELECT count(*) FROM well_readings) AS total_rows,
       CAST(ceil((SELECT count(*) FROM well_readings) / 100) AS BIGINT) AS total_pages
FROM (SELECT * FROM well_readings ORDER BY reading_id, recorded_at LIMIT 100 OFFSET 200)
"""
