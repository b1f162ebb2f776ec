"""Reading the oilfield tables and the job-sheet vocabulary they share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wellmetrics.operators.roles import DictionaryColumn

TABLES = (
    "wells",
    "source_files",
    "source_headers",
    "stimulation_jobs",
    "well_readings",
    "drilling_runs",
    "column_dictionary",
    "kpi_definitions",
)

# Job-sheet columns of the stimulation table, keyed by their column-dictionary canonical name.
CANONICAL_TO_JOB_COLUMN = {
    "Region": "region",
    "Lease": "lease",
    "Field": "field",
    "Well ID": "well_name",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Operational Permit": "permit",
    "Well Category": "well_category",
    "Intervention Type": "intervention_type",
    "Company": "company",
    "Contract": "contract",
    "Sensor / Nodal": "sensor_nodal",
    "Date": "job_date",
    "Cost (USD)": "cost_usd",
    "Solvent Volume (m3)": "solvent_m3",
    "Acid Volume (m3)": "acid_m3",
    "Divergent Volume (m3)": "divergent_m3",
    "Inhibitor Volume (m3)": "inhibitor_m3",
    "Neutralizer Volume (m3)": "neutralizer_m3",
    "Linear Gel Volume (m3)": "linear_gel_m3",
    "Treated Water Volume (m3)": "treated_water_m3",
    "Brine Volume (m3)": "brine_m3",
    "Water Volume (m3)": "water_m3",
    "Liquid Displacement (m3)": "liquid_displacement_m3",
    "Nitrogen Displacement (m3)": "nitrogen_displacement_m3",
    "Total Fluid Volume (m3)": "total_fluid_m3",
    "Top (ft)": "top_depth",
    "Base (ft)": "base_depth",
    "Qo Before (bpd)": "qo_before",
    "Qo After (bpd)": "qo_after",
    "Qo Difference (bpd)": "qo_diff",
    "Ptp Before (kg/cm²)": "ptp_before",
    "Ptp After (kg/cm²)": "ptp_after",
    "Ptp Difference (kg/cm²)": "ptp_diff",
    "Pwf Before (kg/cm²)": "pwf_before",
    "Pwf After (kg/cm²)": "pwf_after",
    "Pwf Difference (kg/cm²)": "pwf_diff",
    "Revenue (USD)": "revenue_usd",
    "Producing Formation": "formation",
    "Reaction Time in Bottom (hrs)": "reaction_hours",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One whole table of the data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def job_dictionary(spark: SparkSession, data_dir: str) -> list[DictionaryColumn]:
    """The job table's columns with the names that files give them (a fixed configuration table)."""
    rows = table(spark, data_dir, "column_dictionary").orderBy("position").collect()
    return [
        DictionaryColumn(
            CANONICAL_TO_JOB_COLUMN[r["canonical_name"]], (r["canonical_name"], *(r["aliases"] or ())), r["category"]
        )
        for r in rows
        if r["canonical_name"] in CANONICAL_TO_JOB_COLUMN
    ]


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stimulation_jobs")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "well_readings")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "drilling_runs")


# Column kinds of the stimulation job table, in table order.
JOB_IDS = ("job_id", "file_id", "source_row")
JOB_TEXT = (
    "region", "lease", "field", "well_name", "latitude", "longitude", "permit", "well_category",
    "intervention_type", "company", "contract", "sensor_nodal", "report_date", "formation", "remarks",
)
JOB_TIMESTAMPS = ("job_date", "loaded_at")
JOB_MEASURES = (
    "cost_usd", "solvent_m3", "acid_m3", "divergent_m3", "inhibitor_m3", "neutralizer_m3",
    "linear_gel_m3", "treated_water_m3", "brine_m3", "water_m3", "liquid_displacement_m3",
    "nitrogen_displacement_m3", "total_fluid_m3", "top_depth", "base_depth", "qo_before",
    "qo_after", "qo_diff", "ptp_before", "ptp_after", "ptp_diff", "pwf_before", "pwf_after",
    "pwf_diff", "revenue_usd", "reaction_hours",
)

# All job-table columns in table order.
JOB_COLUMNS = (
    "job_id", "file_id", "source_row", "region", "lease", "field", "well_name", "latitude", "longitude",
    "permit", "well_category", "intervention_type", "company", "contract", "sensor_nodal", "job_date",
    "report_date", *JOB_MEASURES[:25], "formation", "reaction_hours", "remarks", "loaded_at",
)

# All well-reading columns in table order.
READING_COLUMNS = (
    "reading_id", "well_id", "reading_date", "field", "operator", "oil_bbl", "water_cut_pct",
    "gas_oil_ratio", "pressure_psi", "temperature_f", "api_gravity", "source", "recorded_at",
)
