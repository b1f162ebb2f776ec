"""Drilling KPIs over the ``drilling_runs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmetrics.operators import kpis
from wellmetrics.plans.sqltext import fin, sum0
from wellmetrics.plans.tables import runs


def average_drilling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean drilling time per run."""
    return kpis.average_drilling_time(runs(spark, data_dir), "drilling_hours")


AVERAGE_DRILLING_TIME_SQL = (
    f"SELECT avg({fin('drilling_hours')}) AS average_hours, count({fin('drilling_hours')}) AS n FROM drilling_runs"
)


def footage_drilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total footage drilled over all runs."""
    return kpis.footage_drilled(runs(spark, data_dir), "footage_ft")


FOOTAGE_DRILLED_SQL = f"SELECT {sum0('footage_ft')} AS total_footage FROM drilling_runs"


def drilling_efficiency_by_rig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, footage, mean drilling time, rate of penetration and non-productive share per rig."""
    return kpis.drilling_efficiency(runs(spark, data_dir), ["rig_name"], "footage_ft", "drilling_hours", "npt_hours")


DRILLING_EFFICIENCY_BY_RIG_SQL = f"""
WITH t AS (SELECT rig_name, count(*) AS runs, {sum0('footage_ft')} AS footage,
                  avg({fin('drilling_hours')}) AS mean_hours, {sum0('drilling_hours')} AS h, {sum0('npt_hours')} AS n
           FROM drilling_runs GROUP BY rig_name)
SELECT rig_name, runs, footage, mean_hours, CASE WHEN h <> 0 THEN footage / h END AS rop,
       CASE WHEN h + n <> 0 THEN n / (h + n) END AS npt_share
FROM t
"""


def npt_by_hole_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where drilling time is lost: runs, footage, mean drilling time, rate of penetration and
    non-productive share per hole section and rig."""
    return kpis.drilling_efficiency(
        runs(spark, data_dir), ["hole_section", "rig_name"], "footage_ft", "drilling_hours", "npt_hours"
    )


NPT_BY_HOLE_SECTION_SQL = f"""
WITH t AS (SELECT hole_section, rig_name, count(*) AS runs, {sum0('footage_ft')} AS footage,
                  avg({fin('drilling_hours')}) AS mean_hours, {sum0('drilling_hours')} AS h, {sum0('npt_hours')} AS n
           FROM drilling_runs GROUP BY hole_section, rig_name)
SELECT hole_section, rig_name, runs, footage, mean_hours, CASE WHEN h <> 0 THEN footage / h END AS rop,
       CASE WHEN h + n <> 0 THEN n / (h + n) END AS npt_share
FROM t
"""
