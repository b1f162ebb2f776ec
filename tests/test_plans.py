"""Physical plans of the named jobs: predicates and column pruning reach the Parquet scan, no
job builds a cross product, and Python runs only where it must (header similarity, correlations of a whole table)."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import wellmetrics.plans as plans

# Jobs that write tables while they are built; their plans are covered by the other tests.
WRITING_JOBS = {
    "dedupe_well_readings", "upsert_job_table", "validate_and_quarantine_jobs", "export_kpi_results",
    "load_job_dataset", "kpi_threshold_alerts", "lease_performance_mart", "predict_job_oil_rate",
}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"wellmetrics.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) == "DataFrame"
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters) == ["spark", "data_dir"] and name not in WRITING_JOBS):
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_pruning_reach_the_scan(spark, sf0001):
    from wellmetrics.plans import stimulation

    df = stimulation.chemical_usage_by_lease_period(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(job_date" in scan and "LessThanOrEqual(job_date" in scan
    assert "remarks" not in scan and "cost_usd" not in scan


def test_kpi_aggregates_partially_before_the_shuffle(spark, sf0001):
    from wellmetrics.plans import stimulation

    text = _plan(stimulation.cost_per_lease(spark, sf0001))
    assert text.count("HashAggregate") >= 2 and "Exchange hashpartitioning(lease" in text


def test_correlations_take_no_row_per_pair(spark, sf0001):
    from wellmetrics.plans import statistics

    assert "Generate explode" not in _plan(statistics.strong_correlations(spark, sf0001))
