"""Forecasts judged by what came and by what they may know, and alerts against a plain walk through the months."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wellmetrics.operators.alerts import with_alerts
from wellmetrics.operators.forecasts import forecast_with_backtest
from wellmetrics.plans import monitoring
from wellmetrics.plans.tables import readings


def test_backtest_beats_the_last_value(spark, sf001):
    found = monitoring.forecast_field_oil_rate(spark, sf001).toPandas()
    assert (found.groupby("field").size() == 24).all() and (found["forecast"] >= 0).all()
    assert sorted(found[found["kind"] == "forecast"]["month"].unique()) == [f"2025-{m:02d}" for m in range(1, 13)]
    monthly = readings(spark, sf001).where("reading_date < '2024-01-01' and oil_bbl between -1e9 and 1e9")
    monthly = monthly.groupBy("field", F.date_format("reading_date", "yyyy-MM").alias("month")).agg(F.avg("oil_bbl").alias("last")).toPandas()
    last = monthly.sort_values("month").groupby("field")["last"].last()
    tested = found[(found["kind"] == "backtest") & found["actual"].notna()]
    error = (tested["forecast"] - tested["actual"]).abs().mean()
    assert error < 0.85 * (last.loc[tested["field"]].values - tested["actual"]).abs().mean()


def test_backtest_knows_nothing_of_its_year(spark):
    source = random.Random(1)
    months = [(year, month) for year in range(2020, 2025) for month in range(1, 13)]
    # Fields that fall steadily, stand still at 0, jump, and end early; one has too few months.
    rows = [("falls", y, m, 100 * math.exp(-0.03 * i)) for i, (y, m) in enumerate(months)]
    rows += [("idle", y, m, 0.0) for y, m in months] + [("jumps", y, m, source.choice([1e-9, 1e9, -5.0])) for y, m in months]
    rows += [("ended", y, m, 50.0) for y, m in months[:24]] + [("new", y, m, 9.0) for y, m in months[-35:]]
    rows += [("falls", 2021, 5, float("nan")), ("falls", 2021, 5, None), (None, 2021, 5, 1.0)]

    def run(rows):
        df = spark.createDataFrame(rows, "field string, y int, m int, oil double").withColumn("day", F.make_date("y", "m", F.lit(3)))
        return {tuple(r)[:3]: r for r in forecast_with_backtest(df, "day", "oil", ["field"], 2024).collect()}

    found = run(rows)
    assert {k[0] for k in found} == {"falls", "idle", "jumps", "ended"} and len(found) == 4 * 24
    assert all(math.isfinite(r["forecast"]) and r["forecast"] >= 0 for r in found.values())
    falls = found["falls", "2024-12", "backtest"]
    assert falls["forecast"] == pytest.approx(falls["actual"], rel=1e-6)
    assert found["idle", "2025-01", "forecast"]["forecast"] == 0 and found["ended", "2024-01", "backtest"]["actual"] is None
    changed = run([(f, y, m, 7.0 if y == 2024 else v) for f, y, m, v in rows])
    assert all(changed[k]["forecast"] == pytest.approx(r["forecast"], rel=1e-9) for k, r in found.items() if k[2] == "backtest")


def test_alerts_follow_the_nearest_month_with_a_status(spark):
    values = [5.0, None, 12.0, None, 11.0, 3.0, 30.0, 2.0, 9.0]
    rows = [("a", i, v, 4.0, 8.0, 2.5, 10.0) for i, v in enumerate(values)] + [("b", 0, 99.0, None, 8.0, None, None), ("c", 4, 1.0, None, None, 2.0, None)]
    df = spark.createDataFrame(rows, "kpi string, month int, value double, optimal_low double, optimal_high double, warning_below double, warning_above double")
    got = {(r["kpi"], r["month"]): (r["status"], r["previous_status"], r["alert"]) for r in with_alerts(df, ["kpi"], "month").collect()}
    assert [got["a", i] for i in range(len(values))] == [
        ("optimal", None, False), (None, "optimal", False), ("warning", "optimal", True), (None, "warning", False), ("warning", "warning", False),
        ("normal", "warning", False), ("warning", "normal", True), ("warning", "warning", False), ("normal", "warning", False),
    ]
    assert got["b", 0] == ("normal", None, False) and got["c", 4] == ("warning", None, True)
