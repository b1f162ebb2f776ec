"""Well master links: typed well names to well ids, and production around each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.operators import current, wells
from wellmetrics.operators.common import ranked_within
from wellmetrics.plans.production import READING_ORDER, _CURRENT_READINGS_SQL
from wellmetrics.plans.sqltext import fin, latest_first
from wellmetrics.plans.tables import JOB_COLUMNS, jobs, readings, table

# A job's version order: latest load, then the larger file id, then the later sheet row.
JOB_ORDER = ("loaded_at", "file_id", "source_row")


def well_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the well names typed on job sheets to well ids of the well master."""
    return wells.reconcile_well_names(jobs(spark, data_dir), table(spark, data_dir, "wells"))


_NORMALIZED_SQL = "upper(regexp_replace(regexp_replace(well_name, '^\\s+|\\s+$', '', 'g'), '\\s+', '-', 'g'))"

WELL_NAME_RECONCILIATION_SQL = f"""
WITH n AS (SELECT well_name, {_NORMALIZED_SQL} AS normalized_name, count(*) AS jobs
           FROM stimulation_jobs WHERE well_name IS NOT NULL GROUP BY well_name)
SELECT n.well_name, n.normalized_name, w.well_id, n.jobs
FROM n LEFT JOIN wells w ON w.well_name = n.normalized_name
"""


def job_production_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current job's well production in the 30 days before and after the job day."""
    cur_jobs = current.latest_rows(jobs(spark, data_dir), ["job_id"], JOB_ORDER)
    cur_jobs = cur_jobs.where(F.col("job_date") >= F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
    ids = wells.reconcile_well_names(cur_jobs, table(spark, data_dir, "wells")).where(F.col("well_id").isNotNull())
    linked = cur_jobs.join(ids.select("well_name", "well_id"), "well_name")
    cur_readings = current.latest_rows(readings(spark, data_dir), ["reading_id"], READING_ORDER)
    return wells.production_around_jobs(linked, cur_readings, 30)


_JOB_LATEST_FIRST = latest_first(JOB_ORDER, JOB_COLUMNS, ("job_id",))

JOB_PRODUCTION_BEFORE_AFTER_SQL = f"""
WITH cj AS (SELECT * EXCLUDE (rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_JOB_LATEST_FIRST}) AS rn
              FROM stimulation_jobs) WHERE rn = 1),
j AS (SELECT cj.job_id, w.well_id, CAST(cj.job_date AS DATE) AS job_day FROM cj
      JOIN wells w ON w.well_name = {_NORMALIZED_SQL.replace('well_name', 'cj.well_name')}
      WHERE cj.job_date >= TIMESTAMP '1900-01-01'),
r AS (SELECT well_id, CAST(reading_date AS DATE) AS d, {fin('oil_bbl')} AS v FROM ({_CURRENT_READINGS_SQL})),
a AS (SELECT j.job_id,
             count(r.v) FILTER (WHERE r.d BETWEEN j.job_day - 30 AND j.job_day - 1) AS n_before,
             avg(r.v) FILTER (WHERE r.d BETWEEN j.job_day - 30 AND j.job_day - 1) AS mean_before,
             count(r.v) FILTER (WHERE r.d BETWEEN j.job_day + 1 AND j.job_day + 30) AS n_after,
             avg(r.v) FILTER (WHERE r.d BETWEEN j.job_day + 1 AND j.job_day + 30) AS mean_after
      FROM j LEFT JOIN r ON r.well_id = j.well_id AND r.d BETWEEN j.job_day - 30 AND j.job_day + 30
      GROUP BY j.job_id)
SELECT j.job_id, j.well_id, j.job_day, a.n_before, a.mean_before, a.n_after, a.mean_after,
       a.mean_after - a.mean_before AS change
FROM j JOIN a USING (job_id)
"""


def well_intervention_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's jobs in date order with the days since its previous job and the production
    change around each job, to judge repeat treatments.

    Job numbers come from a distributed rank per well, and the previous job is found by an
    equi-join on ``(well, job number - 1)``, so a well with many jobs never sits in one task.
    """
    around = job_production_before_after(spark, data_dir)
    numbered = ranked_within(around, ["well_id"], [F.col("job_day"), F.col("job_id")], "job_number")
    previous = numbered.select("well_id", (F.col("job_number") + 1).alias("job_number"), F.col("job_day").alias("_prev"))
    out = numbered.join(previous, ["well_id", "job_number"], "left")
    return out.select(
        "well_id", "job_number", "job_id", "job_day",
        F.datediff(F.col("job_day"), F.col("_prev")).alias("days_since_previous"),
        "n_before", "mean_before", "n_after", "mean_after", "change",
    )
