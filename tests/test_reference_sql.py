"""Every job with a reference SQL constant gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import wellmetrics.plans as plans
from comparing import assert_same_rows, duck_rows, spark_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"wellmetrics.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("job, sql", _cases())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    expected = duck_rows(sf001, sql, df.columns)
    assert_same_rows(spark_rows(df), expected, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("job, sql", _cases())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    df = job(spark, odd)
    expected = duck_rows(odd, sql, df.columns)
    assert_same_rows(spark_rows(df), expected, rel=1e-7, abs_tol=1e-7)
