"""Profiles of the job and readings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmetrics.operators import profiling
from wellmetrics.plans.tables import JOB_IDS, JOB_MEASURES, JOB_TEXT, JOB_TIMESTAMPS, job_dictionary, jobs, table

# Questions the job-table assistant answers from the data alone.
MENTIONS_QUESTION = (
    "¿Qué relación hay entre cost_usd, qo_after y revenue_usd? "
    "Agrupar por intervention_type y revisar job_date."
)
TOPIC_QUESTION = "¿Cuál es el costo y la producción por pozo? What do the chemical volumes look like?"


def declared_classes(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Filter classes declared by the column dictionary (a fixed configuration table)."""
    rows = table(spark, data_dir, "column_dictionary").select("canonical_name", "data_type").collect()
    return {r["canonical_name"]: r["data_type"] for r in rows}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the job table; a column named as in the dictionary takes its
    declared class."""
    return profiling.profile_columns(jobs(spark, data_dir), declared_classes(spark, data_dir))


def _present_sql(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if c in JOB_MEASURES else c


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count(*) - count({_present_sql(c)}) AS nulls,
       100.0 * (count(*) - count({_present_sql(c)})) / count(*) AS null_pct,
       count(DISTINCT {_present_sql(c)}) AS distinct_count,
       '{k}' AS filter_class FROM stimulation_jobs"""
    for c, t, k in (
        [(c, "bigint", "numerical") for c in JOB_IDS[:2]] + [("source_row", "int", "numerical")]
        + [(c, "string", "categorical") for c in JOB_TEXT]
        + [(c, "timestamp_ntz", "date") for c in JOB_TIMESTAMPS]
        + [(c, "double", "numerical") for c in JOB_MEASURES]
    )
)


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, latest and whole-day span of the job table's date columns."""
    return profiling.profile_dates(jobs(spark, data_dir))


PROFILE_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS earliest, max({c}) AS latest, "
    f"CAST(floor(epoch(max({c}) - min({c})) / 86400) AS BIGINT) AS span_days FROM stimulation_jobs"
    for c in JOB_TIMESTAMPS
)


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report profiling the whole job table."""
    return profiling.profile_dataset(jobs(spark, data_dir), declared_classes(spark, data_dir), JOB_IDS)


def profile_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the job columns a question names, with correlations and group figures."""
    return profiling.profile_mentions(jobs(spark, data_dir), MENTIONS_QUESTION)


def profile_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """A question about cost, production and wells answered through the topics of the column dictionary."""
    return profiling.profile_topic(jobs(spark, data_dir), TOPIC_QUESTION, job_dictionary(spark, data_dir))


