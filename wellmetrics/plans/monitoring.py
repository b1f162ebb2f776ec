"""Looking ahead and keeping watch: production forecasts, expected treatment results, KPI alerts and abnormal readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.functions import month_label
from wellmetrics.operators import cleaning, formulas
from wellmetrics.operators.alerts import with_alerts
from wellmetrics.operators.anomalies import outside_own_past
from wellmetrics.operators.common import clean_value
from wellmetrics.operators.current import latest_rows
from wellmetrics.operators.forecasts import forecast_with_backtest
from wellmetrics.operators.outcomes import learn_outcomes, predict_outcomes
from wellmetrics.plans.formulas import stored_kpis
from wellmetrics.plans.production import _CURRENT_READINGS_SQL, current_readings
from wellmetrics.plans.tables import jobs, readings, runs, table
from wellmetrics.sources.storage import new_folder

LAST_KNOWN_YEAR = 2024
THRESHOLDS = ("optimal_low", "optimal_high", "warning_below", "warning_above")
WATCHED_MEASURES = ("oil_bbl", "water_cut_pct", "gas_oil_ratio", "pressure_psi", "temperature_f", "api_gravity")
PREDICTED_FROM = "2023-01-01 00:00:00"
# What is planned or measured before a treatment.
PLANNED_MEASURES = (
    "solvent_m3", "acid_m3", "divergent_m3", "inhibitor_m3", "neutralizer_m3", "linear_gel_m3", "treated_water_m3", "brine_m3",
    "water_m3", "liquid_displacement_m3", "nitrogen_displacement_m3", "top_depth", "base_depth", "ptp_before", "pwf_before",
)
PLANNED_LABELS = ("region", "field", "well_category", "intervention_type", "company", "formation")


def forecast_field_oil_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's mean oil rate for the next twelve months, and the same forecast made a year earlier beside what came."""
    return forecast_with_backtest(current_readings(readings(spark, data_dir)), "reading_date", "oil_bbl", ["field"], LAST_KNOWN_YEAR)


def _dated_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows behind the KPIs of each service line, with their ``field`` and ``month``."""
    wells = table(spark, data_dir, "wells").select("well_id", "field")
    tables = {
        "stimulation": (jobs(spark, data_dir), "job_date"),
        "drilling": (runs(spark, data_dir).join(wells, "well_id"), "start_time"),
        "production": (readings(spark, data_dir), "reading_date"),
    }
    return {
        line: cleaning.clean_missing(df).where((F.year(date) >= 1900) & F.col("field").isNotNull()).withColumn("month", month_label(F.col(date)))
        for line, (df, date) in tables.items()
    }


def kpi_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored KPI with thresholds per field and month, its status, and whether it has just turned to warning.

    KPIs that cannot be evaluated are reported in a table of their own, ``failed_kpis-...`` in the shared folder.
    """
    # A fixed configuration table.
    definitions = table(spark, data_dir, "kpi_definitions").where(F.coalesce(*THRESHOLDS).isNotNull()).select("kpi_id", *THRESHOLDS)
    watched = {r["kpi_id"] for r in definitions.collect()}
    found = []
    for line, rows in _dated_rows(spark, data_dir).items():
        kpis = [k for k in stored_kpis(spark, data_dir, line, with_steps=False) if k.kpi_id in watched]
        if kpis:
            found.append(formulas.evaluate_kpis(rows, kpis, ["field", "month"]))
    if not found:
        empty = "kpi_id long, field string, month string, name string, value double, status string, previous_status string, alert boolean"
        return spark.createDataFrame([], empty)
    values = reduce(DataFrame.unionByName, found)
    values.where("failed").select("kpi_id", "name", "error").write.parquet(new_folder(spark, "failed_kpis"))
    values = values.where("not failed").withColumn("value", F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value")))
    watched_values = with_alerts(values.join(F.broadcast(definitions), "kpi_id"), ["kpi_id", "field"], "month")
    return watched_values.select("kpi_id", "field", "month", "name", "value", "status", "previous_status", "alert")


# The success rate averages decimals of one digit, for which Spark SQL keeps five digits.
KPI_THRESHOLD_ALERTS_SQL = """
WITH j AS (SELECT field, job_date AS t,
                  CASE WHEN isfinite(cost_usd) THEN cost_usd END AS cost, CASE WHEN isfinite(qo_before) THEN qo_before END AS qb,
                  CASE WHEN isfinite(qo_after) THEN qo_after END AS qa, CASE WHEN isfinite(acid_m3) THEN acid_m3 END AS acid,
                  CASE WHEN isfinite(solvent_m3) THEN solvent_m3 END AS solvent
           FROM stimulation_jobs),
d AS (SELECT w.field, start_time AS t, CASE WHEN isfinite(footage_ft) THEN footage_ft END AS ft,
             CASE WHEN isfinite(drilling_hours) THEN drilling_hours END AS h, CASE WHEN isfinite(npt_hours) THEN npt_hours END AS npt,
             CASE WHEN isfinite(r.cost_usd) THEN r.cost_usd END AS cost
      FROM drilling_runs r JOIN wells w USING (well_id)),
v AS (SELECT field, strftime(t, '%Y-%m') AS month, unnest([
             {'kpi_id': 9000000000006, 'value': sum(qa - qb) / nullif(sum(acid + solvent), 0)},
             {'kpi_id': 9000000000007, 'value': sum(cost) / nullif(sum(qa - qb), 0)},
             {'kpi_id': 9000000000008, 'value': avg(qa / nullif(qb, 0))},
             {'kpi_id': 9000000000009, 'value': round(avg(CASE WHEN qa > qb THEN 1 ELSE 0 END), 5)}]) AS k
      FROM j WHERE t >= TIMESTAMP '1900-01-01' AND field IS NOT NULL GROUP BY field, strftime(t, '%Y-%m')
      UNION ALL
      SELECT field, strftime(t, '%Y-%m'), unnest([
             {'kpi_id': 9000000000017, 'value': sum(ft) / nullif(sum(h), 0)},
             {'kpi_id': 9000000000018, 'value': sum(npt) / nullif(sum(h + npt), 0)},
             {'kpi_id': 9000000000020, 'value': sum(cost) / nullif(sum(ft), 0)}])
      FROM d WHERE t >= TIMESTAMP '1900-01-01' AND field IS NOT NULL GROUP BY field, strftime(t, '%Y-%m')
      UNION ALL
      SELECT field, strftime(reading_date, '%Y-%m'), unnest([
             {'kpi_id': 9000000000022, 'value': avg(CASE WHEN isfinite(water_cut_pct) THEN water_cut_pct END)}])
      FROM well_readings WHERE reading_date >= TIMESTAMP '1900-01-01' AND field IS NOT NULL GROUP BY field, strftime(reading_date, '%Y-%m')),
s AS (SELECT k.kpi_id AS kpi_id, field, month, name, k.value AS value,
             CASE WHEN k.value IS NULL THEN NULL WHEN k.value BETWEEN optimal_low AND optimal_high THEN 'optimal'
                  WHEN k.value < warning_below OR k.value > warning_above THEN 'warning' ELSE 'normal' END AS status
      FROM v JOIN kpi_definitions p ON p.kpi_id = k.kpi_id),
p AS (SELECT *, last_value(status IGNORE NULLS) OVER (PARTITION BY kpi_id, field ORDER BY month
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_status FROM s)
SELECT *, coalesce(status = 'warning', false) AND coalesce(previous_status <> 'warning', true) AS alert FROM p
"""


def flag_abnormal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far outside what their own well showed in the year before, to catch faulty sensors and sudden changes."""
    cur = current_readings(readings(spark, data_dir).drop("operator", "source"))
    return outside_own_past(cur, WATCHED_MEASURES)


_PAST = "PARTITION BY well_id, measure ORDER BY day RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING"

FLAG_ABNORMAL_READINGS_SQL = f"""
WITH m AS (SELECT reading_id, well_id, reading_date, datediff('day', DATE '1970-01-01', CAST(reading_date AS DATE)) AS day,
                  unnest([{", ".join(f"{{'measure': '{m}', 'value': {m}}}" for m in WATCHED_MEASURES)}], recursive := true)
           FROM ({_CURRENT_READINGS_SQL})),
q AS (SELECT *, count(*) OVER ({_PAST}) AS earlier, quantile_cont(value, 0.25) OVER ({_PAST}) AS q1, quantile_cont(value, 0.75) OVER ({_PAST}) AS q3
      FROM m WHERE isfinite(value)),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q WHERE earlier >= 10)
SELECT reading_id, measure, well_id, reading_date, value, earlier, lower, upper FROM f
WHERE value < lower - 0.000001 OR value > upper + 0.000001
"""


def predict_job_oil_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oil rate expected after each treatment since 2023, learned from earlier ones, to choose the wells worth treating.

    The model is kept as ``job_outcome_model-...`` in the shared folder.
    """
    cur = latest_rows(jobs(spark, data_dir).drop("remarks"), ["job_id"], ("loaded_at", "file_id", "source_row"))
    cur = cur.where((F.year("job_date") >= 1900) & clean_value(cur, "qo_before").isNotNull())
    later = F.col("job_date") >= F.lit(PREDICTED_FROM).cast("timestamp_ntz")
    model = learn_outcomes(cur.where(~later), "qo_before", "qo_after", PLANNED_MEASURES, PLANNED_LABELS)
    if model is not None:
        model.save(new_folder(spark, "job_outcome_model"))
    found = predict_outcomes(model, cur.where(later), "qo_before", PLANNED_MEASURES, PLANNED_LABELS)
    return found.select("job_id", "qo_before", clean_value(found, "qo_after").alias("actual"), "predicted")
