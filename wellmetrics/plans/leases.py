"""What happens on each lease: treatments, drilling and production brought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.functions import month_label
from wellmetrics.operators.common import clean_value
from wellmetrics.operators.current import latest_rows, validation_reason
from wellmetrics.operators.wells import normalize_well_name
from wellmetrics.plans.ingest import JOB_ORDER, UPSERT_JOB_TABLE_SQL, validation_rules
from wellmetrics.plans.production import _CURRENT_READINGS_SQL, current_readings
from wellmetrics.plans.sqltext import fin, sum0
from wellmetrics.plans.tables import jobs, readings, runs, table
from wellmetrics.sources.storage import new_folder

_AMOUNTS = ("job_cost", "oil_gain", "drilling_cost", "oil")


def _events(rows: DataFrame, kind: str, key: str, well: Column, date: str, **amounts: Column) -> DataFrame:
    """One narrow row per job, run or reading: its ``well`` as given, its ``lease`` if the well is known, and its amounts."""
    values = [amounts.get(a, F.lit(None).cast("double")).alias(a) for a in _AMOUNTS]
    return rows.select(
        F.lit(kind).alias("kind"), F.col(key).alias("row_id"), well.cast("string").alias("well"), F.col(date).alias("date"),
        F.col("well_lease").alias("lease"), *values
    )


def lease_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current jobs, all drilling runs and current readings, each with the lease of its well.

    ``lease`` is null where the well is not in the master, or where a typed name fits several of its wells.
    """
    wells = table(spark, data_dir, "wells")
    by_id = wells.groupBy("well_id").agg(F.max("lease").alias("well_lease"))
    by_name = wells.groupBy(F.col("well_name").alias("master_name")).agg(
        F.when(F.min("well_id") == F.max("well_id"), F.max("lease")).alias("well_lease")
    )
    # Remarks are compared last when versions tie, so they decide nothing that is used here; the same holds for most columns of a reading.
    treated = latest_rows(jobs(spark, data_dir).drop("remarks"), ["job_id"], JOB_ORDER)
    treated = treated.where(validation_reason(validation_rules()).isNull())
    treated = treated.join(by_name, normalize_well_name(F.col("well_name")) == F.col("master_name"), "left")
    measured = current_readings(readings(spark, data_dir).select("reading_id", "well_id", "reading_date", "oil_bbl", "recorded_at"))
    measured = measured.join(by_id, "well_id", "left")
    drilled = runs(spark, data_dir).join(by_id, "well_id", "left")
    gain = clean_value(treated, "qo_after") - clean_value(treated, "qo_before")
    found = [
        _events(treated, "job", "job_id", F.col("well_name"), "job_date", job_cost=clean_value(treated, "cost_usd"), oil_gain=gain),
        _events(drilled, "run", "run_id", F.col("well_id"), "start_time", drilling_cost=clean_value(drilled, "cost_usd")),
        _events(measured, "reading", "reading_id", F.col("well_id"), "reading_date", oil=clean_value(measured, "oil_bbl")),
    ]
    return reduce(DataFrame.unionByName, found)


def lease_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report per lease on treatments, drilling and production, for asset reviews.

    The events behind it are written once, in two parts: ``placed=true`` feeds the report, and ``placed=false`` is the
    table of rejects, whose wells are not known. The report is written too and returned as written.
    """
    events = lease_events(spark, data_dir).withColumn("placed", F.col("lease").isNotNull())
    root = new_folder(spark, "lease_events")
    events.write.partitionBy("placed").parquet(root)
    placed = spark.read.schema(events.schema).parquet(root).where("placed and date is not null")

    def rows_of(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0.0)).alias(amount)

    report = placed.groupBy("lease", month_label(F.col("date")).alias("month")).agg(
        rows_of("job").alias("jobs"), total("job_cost"), total("oil_gain"),
        rows_of("run").alias("runs"), total("drilling_cost"),
        rows_of("reading").alias("readings"), F.avg("oil").alias("oil_mean"),
    )
    path = new_folder(spark, "lease_report")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


LEASE_PERFORMANCE_MART_SQL = f"""
WITH names AS (SELECT well_name AS master_name, max(lease) AS lease FROM wells GROUP BY well_name HAVING count(DISTINCT well_id) = 1),
ids AS (SELECT well_id, max(lease) AS lease FROM wells GROUP BY well_id),
j AS (SELECT n.lease, strftime(job_date, '%Y-%m') AS month, count(*) AS jobs, {sum0('cost_usd')} AS job_cost,
             coalesce(sum({fin('qo_after')} - {fin('qo_before')}), 0) AS oil_gain
      FROM ({UPSERT_JOB_TABLE_SQL}) c
      JOIN names n ON master_name = upper(regexp_replace(regexp_replace(c.well_name, '^\\s+|\\s+$', '', 'g'), '\\s+', '-', 'g'))
      WHERE job_date >= TIMESTAMP '1900-01-01' AND NOT coalesce(top_depth > base_depth, false) GROUP BY ALL),
r AS (SELECT ids.lease, strftime(start_time, '%Y-%m') AS month, count(*) AS runs, {sum0('cost_usd')} AS drilling_cost
      FROM drilling_runs JOIN ids USING (well_id) WHERE start_time IS NOT NULL GROUP BY ALL),
p AS (SELECT ids.lease, strftime(reading_date, '%Y-%m') AS month, count(*) AS readings, avg({fin('oil_bbl')}) AS oil_mean
      FROM ({_CURRENT_READINGS_SQL}) JOIN ids USING (well_id) WHERE reading_date IS NOT NULL GROUP BY ALL)
SELECT lease, month, coalesce(jobs, 0) AS jobs, coalesce(job_cost, 0) AS job_cost, coalesce(oil_gain, 0) AS oil_gain,
       coalesce(runs, 0) AS runs, coalesce(drilling_cost, 0) AS drilling_cost, coalesce(readings, 0) AS readings, oil_mean
FROM j FULL JOIN r USING (lease, month) FULL JOIN p USING (lease, month) WHERE lease IS NOT NULL
"""
