"""Writing KPI results as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_result(df: DataFrame, kpi_id: str, dataset_name: str) -> DataFrame:
    """Add the KPI id, the result's column list, the dataset name and one run time (taken once
    per query, so equal on every row)."""
    columns = df.columns
    return df.withColumns(
        {
            "kpi_id": F.lit(kpi_id),
            "dataset_name": F.lit(dataset_name),
            "columns": F.array(*[F.lit(c) for c in columns]),
            "run_at": F.current_timestamp(),
        }
    )


def write_result(df: DataFrame, path: str, kpi_id: str, dataset_name: str) -> None:
    """Write a stamped result as JSON records (one file per task) into an empty folder."""
    stamp_result(df, kpi_id, dataset_name).write.mode("errorifexists").json(path)
