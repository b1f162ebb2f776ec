"""Restart behaviour of the jobs that keep written tables: replayed micro-batches, a stream
stopped midway and restarted from its checkpoint, and re-applied uploads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from wellmetrics.plans.ingest import apply_uploads

SCHEMA = (
    "reading_id long, well_id long, reading_date timestamp_ntz, field string, operator string, "
    "oil_bbl double, water_cut_pct double, gas_oil_ratio double, pressure_psi double, "
    "temperature_f double, api_gravity double, source string, recorded_at timestamp_ntz"
)


def _reading(rid, field, day, oil, arrival):
    return (rid, 1, dt.datetime(2020, 1, day), field, "op", oil, 1.0, 2.0, 3.0, 4.0, 5.0, "scada",
            dt.datetime(2020, 1, day) + dt.timedelta(hours=arrival))


def _arrivals():
    first = [_reading(1, "F1", 1, 10.0, 20), _reading(2, "F1", 2, 5.0, 20), _reading(3, "F2", 31, None, 20)]
    # Later slice: a correction of reading 1, a very late reading for January 1, a repeat and NaN.
    second = [_reading(1, "F1", 1, 12.0, 40), _reading(4, "F1", 1, 7.0, 2000), _reading(2, "F1", 2, 5.0, 20),
              _reading(5, "F2", 31, float("nan"), 25)]
    return first, second


def test_uploads_applied_again_change_nothing(spark):
    rows = spark.createDataFrame(
        [(1, 10, 2, dt.datetime(2020, 1, 1), 5.0), (1, 11, 2, dt.datetime(2021, 1, 1), 6.0),
         (2, 10, 3, dt.datetime(2020, 1, 1), 1.0), (2, 10, 3, dt.datetime(2020, 1, 1), 1.0)],
        "job_id long, file_id long, source_row int, loaded_at timestamp_ntz, cost_usd double",
    )
    files = spark.createDataFrame(
        [(10, dt.datetime(2020, 1, 1)), (11, dt.datetime(2021, 1, 2))], "file_id long, uploaded_at timestamp_ntz"
    )
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "jobs")
    once = {r["job_id"]: r["cost_usd"] for r in apply_uploads(spark, rows, files, root).collect()}
    versions = len(os.listdir(root))
    again = {r["job_id"]: r["cost_usd"] for r in apply_uploads(spark, rows, files, root).collect()}
    assert once == again == {1: 6.0, 2: 1.0}
    assert len(os.listdir(root)) == versions
    assert apply_uploads(spark, rows, files, root).where(F.col("job_id") == 2).count() == 1


def _writing_tasks(root, batch):
    """For each file of a batch, the number of the task that wrote it and the part it belongs to."""
    return [(file.name.split("-")[1], file.parent.name) for file in Path(root).glob(f"batch={batch}-*/*/*.parquet")]
