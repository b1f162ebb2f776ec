"""Expected treatment results, abnormal readings and filled-in volumes. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wellmetrics.operators.anomalies import outside_own_past
from wellmetrics.operators.outcomes import learn_outcomes, predict_outcomes
from wellmetrics.operators.volumes import monthly_volumes
from wellmetrics.plans import monitoring

KNOWN = ("before", ["acid"], ["kind"])


def test_treatment_results_are_learned(spark, tmp_path):
    source = random.Random(3)
    gains = {"Wash": 1.1, "Frac": 2.5}
    rows = []
    for i in range(600):
        kind, before = source.choice(list(gains)), math.exp(source.uniform(2, 7))
        rows.append((i, before, before * gains[kind] * math.exp(source.gauss(0, 0.05)), source.uniform(0, 50), f" {kind.upper()} " if i % 3 else kind))
    rows += [(600, None, 5.0, 1.0, "Wash"), (601, 5.0, float("nan"), None, None)]
    jobs = spark.createDataFrame(rows, "job int, before double, after double, acid double, kind string")
    model = learn_outcomes(jobs, "before", "after", *KNOWN[1:])
    model.save(str(tmp_path / "model"))
    odd = [(1, 100.0, None, "wash"), (2, 100.0, None, "frac"), (3, -5.0, float("inf"), None), (4, 1e308, 1e308, "new"), (5, 0.0, 0.0, "")]
    planned = spark.createDataFrame(odd, "job int, before double, acid double, kind string")
    found = {r["job"]: r["predicted"] for r in predict_outcomes(PipelineModel.load(str(tmp_path / "model")), planned, *KNOWN).collect()}
    assert found[1] == pytest.approx(110, rel=0.15) and found[2] == pytest.approx(250, rel=0.15)
    assert all(math.isfinite(v) and v >= 0 for v in found.values())


def test_few_jobs_give_no_model(spark):
    jobs = spark.createDataFrame([(7.0, 9.0, 1.0, "a")], "before double, after double, acid double, kind string")
    assert learn_outcomes(jobs, "before", "after", *KNOWN[1:]) is None
    assert predict_outcomes(None, jobs, *KNOWN).first()["predicted"] == 7.0


def test_later_results_change_no_prediction(spark, sf001, monkeypatch):
    def run():
        return {r["job_id"]: r for r in monitoring.predict_job_oil_rate(spark, sf001).collect()}

    found, read = run(), monitoring.jobs
    tried = [r for r in found.values() if r["actual"] is not None]
    error = sum(abs(r["actual"] - r["predicted"]) for r in tried)
    assert error <= 0.95 * sum(abs(r["actual"] - r["qo_before"]) for r in tried)

    def changed(spark, data_dir):
        later = F.year("job_date") >= 2023
        return read(spark, data_dir).withColumns({c: F.when(later, F.lit(1.0)).otherwise(F.col(c)) for c in ("qo_after", "qo_diff", "revenue_usd")})

    monkeypatch.setattr(monitoring, "jobs", changed)
    again = run()
    assert again.keys() == found.keys()
    assert all(again[k]["predicted"] == pytest.approx(r["predicted"], rel=1e-6) for k, r in found.items())


def test_readings_are_judged_by_their_own_past(spark):
    source = np.random.default_rng(5)
    start = dt.datetime(1968, 1, 1)
    rows = []
    for i in range(900):
        value = float(source.normal(50, 5)) if i % 40 else float(source.choice([0, 200, math.nan, math.inf]))
        rows.append((i, "hot" if i % 5 else "few", start + dt.timedelta(days=int(source.integers(0, 2500))), value, None))
    rows += [(900, "hot", None, 1e9, None), (901, None, start, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "reading_id int, well_id string, reading_date timestamp_ntz, value double, other double")
    expected = {}
    for key, well, day, value, _ in rows:
        if day is None or not math.isfinite(value):
            continue
        past = [v for _, w, d, v, _ in rows if w == well and d is not None and 1 <= (day - d).days <= 365 and math.isfinite(v)]
        if len(past) >= 10:
            q1, q3 = np.quantile(past, [0.25, 0.75])
            if value < q1 - 1.5 * (q3 - q1) - 1e-6 or value > q3 + 1.5 * (q3 - q1) + 1e-6:
                expected[key] = len(past)
    got = outside_own_past(df, ["value", "other"]).collect()
    assert {r["reading_id"]: r["earlier"] for r in got} == expected and len(got) == len(expected) > 5
    assert {r["measure"] for r in got} == {"value"}
    assert outside_own_past(df.limit(0), ["value"]).count() == 0


def test_many_wells_are_judged_together(spark, capsys):
    wells = [None, *range(40)]
    rows = [(100 * i + d, w, float(d % 5) + (900 if d == 20 + i % 9 else 0)) for i, w in enumerate(wells) for d in range(30)]
    df = spark.createDataFrame(rows, "reading_id int, well_id int, value double").coalesce(1)
    df = df.withColumn("reading_date", F.expr("date_add(date'2020-01-01', reading_id % 100)"))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        # Batches that end inside a well, with it, and that hold all wells.
        for rows_per_batch in (7, 30, 10_000):
            spark.conf.set(size, rows_per_batch)
            found = outside_own_past(df, ["value"])
            got = sorted((r["reading_id"], r["earlier"], r["lower"], r["upper"]) for r in found.collect())
            assert [g[:2] for g in got] == [(100 * i + 20 + i % 9, 20 + i % 9) for i in range(len(wells))]
            assert all(lower < 0 and 4 < upper < 10 for _, _, lower, upper in got)
    finally:
        spark.conf.set(size, before)
    found.explain()
    # No call of its own for each well.
    assert "FlatMapGroups" not in capsys.readouterr().out


def test_volumes_follow_a_straight_line_between_readings(spark):
    days = [("2023-12-30", 10.0), ("2023-12-30", 20.0), ("2024-03-02", 78.0), ("2024-02-01", -1.0), ("2024-02-01", None), ("1899-12-30", 5.0)]
    df = spark.createDataFrame([(1, d, v) for d, v in days] + [(2, "2024-05-31", 0.0)], "well_id int, d string, oil_bbl double")
    got = {(r["well_id"], r["month"]): tuple(r)[2:] for r in monthly_volumes(df.withColumn("reading_date", F.to_date("d"))).collect()}
    # 63 days from a rate of 15 to one of 78: one more each day.
    rates = [15.0 + i for i in range(64)]
    parts = {"2023-12": rates[:2], "2024-01": rates[2:33], "2024-02": rates[33:62], "2024-03": rates[62:]}
    total = 0.0
    for month, part in parts.items():
        total += sum(part)
        assert got[1, month] == pytest.approx((sum(part), len(part), int(month in ("2023-12", "2024-03")), total))
    assert got[2, "2024-05"] == (0.0, 1, 1, 0.0) and len(got) == 5
