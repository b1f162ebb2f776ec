"""KPIs that are written for a table, run on each of its groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellmetrics.operators import stats
from wellmetrics.operators.general_kpis import KPIS, general_kpis

ROWS = [
    ("a", "x", 1.0, 10.0, "2020-01-01", "red"),
    ("a", "x", 3.0, None, "2020-02-01", "red"),
    ("a", "y", 8.0, 30.0, "2020-02-09", None),
    ("b", "x", float("nan"), 5.0, None, "blue"),
    (None, "x", 100.0, 1.0, "2020-01-01", "red"),
]


@pytest.fixture
def table(spark):
    df = spark.createDataFrame(ROWS, "site string, lease string, cost_usd double, acid_m3 double, day string, colour string")
    return df.withColumn("day", F.col("day").cast("timestamp_ntz"))


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_general_kpis_by_any_columns(table):
    got = {tuple(r)[:-1]: r["value"] for r in general_kpis(table, ["site"], ["cost_usd", "acid_m3"], "day", ["colour"]).collect()}
    assert {k[1] for k in got} == set(KPIS)
    summary = {r["site"]: r for r in stats.grouped_summary(table, ["cost_usd"], ["site"]).collect()}
    assert got["a", "ResumenEstadístico", "cost_usd", "", "median"] == summary["a"]["median"] == 3.0
    assert got["b", "ResumenEstadístico", "cost_usd", "", "nulls"] == 1.0
    assert got["a", "MatrizCorrelación", "cost_usd", "acid_m3", "r"] == 1.0
    assert got["b", "DistribuciónNumérica", "cost_usd", "0", "upper"] == 1.0 and got["b", "DistribuciónNumérica", "cost_usd", "", "n"] == 0.0
    assert got["b", "TendenciaTemporal", "cost_usd", "", "slope"] is None
    assert got["a", "TendenciaTemporal", "cost_usd", "", "buckets"] == len([k for k in got if k[:3] == ("a", "TendenciaTemporal", "cost_usd") and k[3]])
    assert got["a", "ConteoPorCategoría", "colour", "red", "count"] == 2.0 and got["a", "ConteoPorCategoría", "colour", "", "distinct_count"] == 1.0
    assert all(v is None or v == v for v in got.values())
    only = general_kpis(table, ["site", "lease"], ["cost_usd"], "day", ["colour"], ["ConteoPorCategoría"]).collect()
    assert {r["kpi"] for r in only} == {"ConteoPorCategoría"} and {(r["site"], r["lease"]) for r in only} == {("a", "x"), ("a", "y"), ("b", "x")}
    with pytest.raises(ValueError, match="unknown KPI"):
        general_kpis(table, ["site"], ["cost_usd"], "day", [], ["Other"])
