"""Per-lease cost trends and per-well decline on the sample tables, against NumPy fits."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from wellmetrics.plans import production, stimulation


def test_lease_cost_trend_matches_numpy(spark, sf001):
    got = {r["lease"]: r for r in stimulation.lease_cost_trend(spark, sf001).collect()}
    con = duckdb.connect()
    pdf = con.execute(
        "SELECT lease, strftime(job_date, '%Y-%m') AS m, "
        "coalesce(sum(CASE WHEN isfinite(cost_usd) THEN cost_usd END), 0) AS c "
        f"FROM read_parquet('{os.path.join(sf001, 'stimulation_jobs.parquet')}') "
        "WHERE lease IS NOT NULL AND job_date IS NOT NULL GROUP BY ALL"
    ).df()
    assert set(got) == set(pdf["lease"])
    for lease, part in pdf.groupby("lease"):
        ys = part.sort_values("m")["c"].to_numpy()
        row = got[lease]
        assert row["buckets"] == len(ys)
        if len(ys) >= 2:
            slope, _ = np.polyfit(np.arange(len(ys)), ys, 1)
            assert row["monthly_change"] == pytest.approx(slope, rel=1e-6, abs=1e-6)
        else:
            assert row["monthly_change"] is None and row["p_value"] is None


def test_production_decline_counts_months(spark, sf0001):
    rows = production.production_decline_by_well(spark, sf0001).collect()
    assert rows and all(r["buckets"] >= 1 for r in rows)
    assert all((r["direction"] is None) == (r["buckets"] < 2) for r in rows)


def test_well_history_numbers_jobs_in_date_order(spark, sf001):
    from wellmetrics.plans import wells

    hist = wells.well_intervention_history(spark, sf001).toPandas()
    around = wells.job_production_before_after(spark, sf001).toPandas()
    assert sorted(hist["job_id"]) == sorted(around["job_id"])
    for _, part in hist.groupby("well_id"):
        ordered = part.sort_values(["job_day", "job_id"])
        assert list(ordered["job_number"]) == list(range(1, len(part) + 1))
        days = [None] + [(b - a).days for a, b in zip(ordered["job_day"][:-1], ordered["job_day"][1:])]
        got = [None if v != v else int(v) for v in ordered["days_since_previous"]]
        assert got == days
