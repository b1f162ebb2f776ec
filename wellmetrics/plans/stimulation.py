"""Cost and chemical KPIs of stimulation jobs, as jobs over the ``stimulation_jobs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.functions import finite, month_label
from wellmetrics.operators import filters, kpis, trends
from wellmetrics.plans.sqltext import csv, fin, sum0
from wellmetrics.plans.tables import jobs

CHEMICALS = kpis.CHEMICALS


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost of all stimulation jobs."""
    return kpis.total_cost(jobs(spark, data_dir), "cost_usd")


TOTAL_COST_SQL = f"SELECT {sum0('cost_usd')} AS total_cost FROM stimulation_jobs"


def cost_per_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total job cost per lease, leases compared exactly."""
    return kpis.cost_per_lease(jobs(spark, data_dir), "lease", "cost_usd")


COST_PER_LEASE_SQL = f"""
SELECT lease, {sum0('cost_usd')} AS total_cost
FROM stimulation_jobs WHERE lease IS NOT NULL GROUP BY lease
"""


def chemical_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume of each of the nine chemicals per lease, in long form."""
    return kpis.chemical_usage(jobs(spark, data_dir), "lease", CHEMICALS)


def _chemical_usage_sql(where: str) -> str:
    sums = csv(f"{sum0(c)} AS {c}" for c in CHEMICALS)
    return f"""
SELECT lease, chemical, volume FROM (
  UNPIVOT (SELECT lease, {sums} FROM stimulation_jobs WHERE lease IS NOT NULL {where} GROUP BY lease)
  ON {csv(CHEMICALS)} INTO NAME chemical VALUE volume)
"""


CHEMICAL_USAGE_SQL = _chemical_usage_sql("")


def chemical_usage_by_lease_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each chemical did each lease use for jobs dated 2016 through 2019?

    The date range is inclusive and a date-only end means midnight, so later hours of
    31 December 2019 fall outside. The filter is pushed to the Parquet scan.
    """
    df = filters.filter_dates(jobs(spark, data_dir), {"job_date": ("2016-01-01", "2019-12-31")})
    return kpis.chemical_usage(df, "lease", CHEMICALS)


CHEMICAL_USAGE_BY_LEASE_PERIOD_SQL = _chemical_usage_sql(
    "AND job_date BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'"
)


def chemical_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease by chemical volumes with a total row per chemical."""
    return kpis.chemical_usage_matrix(jobs(spark, data_dir), "lease", CHEMICALS)


CHEMICAL_USAGE_MATRIX_SQL = f"""
SELECT lease, false AS is_total, {csv(f"{sum0(c)} AS {c}" for c in CHEMICALS)}
FROM stimulation_jobs WHERE lease IS NOT NULL GROUP BY lease
UNION ALL
SELECT NULL, true, {csv(f"{sum0(c)}" for c in CHEMICALS)}
FROM stimulation_jobs WHERE lease IS NOT NULL
"""


def chemical_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chemical's share of the total chemical volume, largest first."""
    return kpis.chemical_share(jobs(spark, data_dir), CHEMICALS)


CHEMICAL_SHARE_SQL = f"""
WITH v AS (
  UNPIVOT (SELECT {csv(f"{sum0(c)} AS {c}" for c in CHEMICALS)} FROM stimulation_jobs)
  ON {csv(CHEMICALS)} INTO NAME chemical VALUE volume),
t AS (SELECT chemical, volume, sum(volume) OVER () AS grand_total FROM v)
SELECT chemical, volume, 100.0 * volume / grand_total AS share_pct, grand_total,
       CAST(row_number() OVER (ORDER BY volume DESC, chemical) AS INTEGER) AS rank
FROM t WHERE grand_total > 0
"""


def chemical_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten chemicals and intervention types used on most job rows."""
    return kpis.chemical_frequency(jobs(spark, data_dir), CHEMICALS, ("intervention_type",), 10)


CHEMICAL_FREQUENCY_SQL = f"""
WITH n AS (SELECT count(*) AS rows FROM stimulation_jobs),
items AS (
  {' UNION ALL '.join(
      f"SELECT '{c}' AS item, 'numeric' AS kind, count(*) FILTER (WHERE {fin(c)} > 0) AS count, "
      f"avg({fin(c)}) FILTER (WHERE {fin(c)} > 0) AS mean FROM stimulation_jobs" for c in CHEMICALS)}
  UNION ALL
  SELECT 'intervention_type: ' || intervention_type, 'text', count(*), NULL::DOUBLE
  FROM stimulation_jobs
  WHERE intervention_type IS NOT NULL AND intervention_type <> ''
    AND lower(intervention_type) NOT IN ('no', 'none', 'na', 'n/a')
  GROUP BY intervention_type),
ranked AS (SELECT *, row_number() OVER (ORDER BY count DESC, item) AS rank FROM items WHERE count > 0)
SELECT CAST(rank AS INTEGER) AS rank, item, kind, CAST(count AS BIGINT) AS count, mean,
       100.0 * count / (SELECT rows FROM n) AS pct
FROM ranked WHERE rank <= 10
"""


def operational_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fluid volume pumped per hour of downhole reaction time."""
    return kpis.operational_efficiency(jobs(spark, data_dir), "total_fluid_m3", "reaction_hours")


OPERATIONAL_EFFICIENCY_SQL = f"""
SELECT volume, hours, CASE WHEN hours <> 0 THEN volume / hours END AS efficiency
FROM (SELECT {sum0('total_fluid_m3')} AS volume, {sum0('reaction_hours')} AS hours FROM stimulation_jobs)
"""


def revenue_by_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per intervention type with the total and the mean across types."""
    return kpis.revenue_by_intervention(jobs(spark, data_dir), "intervention_type", "revenue_usd")


REVENUE_BY_INTERVENTION_SQL = f"""
WITH t AS (SELECT intervention_type, {sum0('revenue_usd')} AS revenue
           FROM stimulation_jobs WHERE intervention_type IS NOT NULL GROUP BY intervention_type)
SELECT intervention_type, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, intervention_type) AS INTEGER) AS rank,
       sum(revenue) OVER () AS total_revenue, avg(revenue) OVER () AS mean_revenue
FROM t
"""


def average_cost_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean job cost per well name as typed, highest first."""
    return kpis.average_cost_per_well(jobs(spark, data_dir), "well_name", "cost_usd")


AVERAGE_COST_PER_WELL_SQL = f"""
WITH t AS (SELECT well_name, count(*) AS jobs, avg({fin('cost_usd')}) AS mean_cost
           FROM stimulation_jobs WHERE well_name IS NOT NULL GROUP BY well_name)
SELECT well_name, jobs, mean_cost,
       CAST(row_number() OVER (ORDER BY mean_cost DESC NULLS LAST, well_name) AS INTEGER) AS rank
FROM t
"""


def cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total job cost per well category, largest first."""
    return kpis.cost_by_category(jobs(spark, data_dir), "well_category", "cost_usd")


COST_BY_CATEGORY_SQL = f"""
WITH t AS (SELECT well_category, {sum0('cost_usd')} AS total_cost
           FROM stimulation_jobs WHERE well_category IS NOT NULL GROUP BY well_category)
SELECT well_category, total_cost,
       CAST(row_number() OVER (ORDER BY total_cost DESC, well_category) AS INTEGER) AS rank
FROM t
"""


def chemical_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil rate gained per cubic metre of acid and solvent, per lease, against 0.8-1.2."""
    df = jobs(spark, data_dir)
    increase = finite(F.col("qo_after")) - finite(F.col("qo_before"))
    chemical = finite(F.col("acid_m3")) + finite(F.col("solvent_m3"))
    return kpis.chemical_efficiency(df, increase, chemical, ["lease"], (0.8, 1.2), 0.5)


CHEMICAL_EFFICIENCY_SQL = f"""
WITH t AS (
  SELECT lease, coalesce(sum({fin('qo_after')} - {fin('qo_before')}), 0)::DOUBLE AS increase_sum,
         coalesce(sum({fin('acid_m3')} + {fin('solvent_m3')}), 0)::DOUBLE AS chemical_sum
  FROM stimulation_jobs WHERE lease IS NOT NULL GROUP BY lease),
r AS (SELECT *, CASE WHEN chemical_sum <> 0 THEN increase_sum / chemical_sum END AS ratio FROM t)
SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio BETWEEN 0.8 AND 1.2 THEN 'optimal'
               WHEN ratio < 0.5 THEN 'warning' ELSE 'normal' END AS status
FROM r
"""


def cost_per_barrel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job cost per barrel per day of oil rate gained, per lease, against 10-30."""
    df = jobs(spark, data_dir)
    increase = finite(F.col("qo_after")) - finite(F.col("qo_before"))
    return kpis.cost_per_barrel(df, F.col("cost_usd"), increase, ["lease"], (10.0, 30.0), 50.0)


COST_PER_BARREL_SQL = f"""
WITH t AS (
  SELECT lease, {sum0('cost_usd')} AS cost_sum,
         coalesce(sum({fin('qo_after')} - {fin('qo_before')}), 0)::DOUBLE AS increase_sum
  FROM stimulation_jobs WHERE lease IS NOT NULL GROUP BY lease),
r AS (SELECT *, CASE WHEN increase_sum <> 0 THEN cost_sum / increase_sum END AS ratio FROM t)
SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio BETWEEN 10 AND 30 THEN 'optimal'
               WHEN ratio > 50 THEN 'warning' ELSE 'normal' END AS status
FROM r
"""


def uplift_by_intervention_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil rate gained by each intervention type."""
    return kpis.uplift_by_type(jobs(spark, data_dir), "intervention_type", "qo_before", "qo_after")


UPLIFT_BY_INTERVENTION_TYPE_SQL = f"""
SELECT intervention_type,
       count({fin('qo_after')} - {fin('qo_before')}) AS jobs,
       avg({fin('qo_after')} - {fin('qo_before')}) AS mean_uplift,
       coalesce(sum({fin('qo_after')} - {fin('qo_before')}), 0)::DOUBLE AS total_uplift
FROM stimulation_jobs WHERE intervention_type IS NOT NULL GROUP BY intervention_type
"""


def success_rate_by_well_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of jobs that raised the oil rate, per well category."""
    return kpis.success_rate(jobs(spark, data_dir), "well_category", "qo_before", "qo_after")


SUCCESS_RATE_BY_WELL_CATEGORY_SQL = f"""
WITH t AS (
  SELECT well_category,
         count(*) FILTER (WHERE {fin('qo_after')} IS NOT NULL AND {fin('qo_before')} IS NOT NULL) AS jobs,
         count(*) FILTER (WHERE {fin('qo_after')} > {fin('qo_before')}) AS successes
  FROM stimulation_jobs WHERE well_category IS NOT NULL GROUP BY well_category)
SELECT well_category, jobs, successes, CASE WHEN jobs > 0 THEN successes / jobs END AS success_rate FROM t
"""


def result_per_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil rate gained per thousand dollars spent, per well name."""
    return kpis.result_per_unit_cost(jobs(spark, data_dir), "well_name", "qo_before", "qo_after", "cost_usd")


RESULT_PER_UNIT_COST_SQL = f"""
WITH c AS (
  SELECT well_name, {fin('qo_before')} AS b, {fin('qo_after')} AS a, {fin('cost_usd')} AS c
  FROM stimulation_jobs WHERE well_name IS NOT NULL),
t AS (
  SELECT well_name,
         count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL) AS jobs,
         coalesce(sum(a - b) FILTER (WHERE c IS NOT NULL), 0)::DOUBLE AS uplift_sum,
         coalesce(sum(c) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0)::DOUBLE AS cost_sum
  FROM c GROUP BY well_name)
SELECT *, CASE WHEN jobs > 0 AND cost_sum <> 0 THEN 1000 * uplift_sum / cost_sum END AS per_kusd FROM t
"""


def lease_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each lease's spending moves: the least-squares trend of its monthly job cost (months
    with dated jobs, in order, gaps collapsed), with direction and significance."""
    df = jobs(spark, data_dir).where(F.col("lease").isNotNull() & F.col("job_date").isNotNull())
    monthly = df.groupBy("lease", month_label(F.col("job_date")).alias("bucket")).agg(
        F.coalesce(F.sum(finite(F.col("cost_usd"))), F.lit(0.0)).alias("mean")
    )
    fit = trends.fit_buckets(monthly, ["lease"])
    return fit.select(
        "lease", "buckets", F.col("slope").alias("monthly_change"), "intercept", "r2", "direction", "p_value",
        "significant",
    )
