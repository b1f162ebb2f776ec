"""Operators on small made-up tables with nulls, NaN, infinities, repeats and ties."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wellmetrics.operators import (
    categories,
    filters,
    histogram,
    kpis,
    paging,
    stats,
    trends,
    wells,
)
from wellmetrics.operators.common import positions, ranked


@pytest.fixture(scope="module")
def small(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    return spark.createDataFrame([(i, "g", v) for i, v in enumerate(values)], "id long, g string, x double")


def test_summary_and_outliers(small):
    row = stats.summary_with_outliers(small, ["x"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert row["std"] == pytest.approx(43.617657, abs=1e-6)
    assert (row["outliers"], row["outlier_min"], row["outlier_max"]) == (1, 100.0, 100.0)
    assert row["outlier_pct"] == pytest.approx(20.0)
    assert row["nulls"] == 1
    grouped = stats.grouped_summary(small, ["x"], ["g"]).first()
    assert grouped["outlier_pct"] == pytest.approx(100 / 6)


def test_all_null_column_keeps_its_row(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    row = stats.summary_with_outliers(df, ["x"]).first()
    assert (row["count"], row["outliers"], row["outlier_pct"], row["nulls"]) == (0, 0, None, 3)


def test_shape_and_automatic_bins(small):
    row = stats.distribution_shape(small, ["x"]).first()
    assert row["skewness"] == pytest.approx(1.497537, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(0.246716, abs=1e-6)
    hist = histogram.auto_histogram(small, ["x"]).collect()
    assert {r["bins"] for r in hist} == {43}
    assert sum(r["count"] for r in hist) == 5


def test_fixed_bins_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (1.0,)], "x double")
    rows = histogram.histogram(df, ["x"], 10).collect()
    assert sorted(r["bin"] for r in rows if r["count"]) == [0, 2, 9]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = histogram.histogram(const, ["x"], 10).collect()
    assert min(r["lower"] for r in rows) == 4.5 and max(r["upper"] for r in rows) == 5.5
    assert [r["bin"] for r in rows if r["count"]] == [5]
    assert histogram.auto_histogram(const, ["x"]).first()["bins"] == 1


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = np.round(rng.gamma(2.0, 3.0, 500), 2)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    counts = [r["count"] for r in sorted(histogram.histogram(df, ["x"], 10).collect(), key=lambda r: r["bin"])]
    assert counts == np.histogram(xs, bins=10)[0].tolist()


def test_date_filter_end_is_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 6, 30, 0, 0),), (dt.datetime(2018, 6, 30, 12, 0),), (None,)], "d timestamp_ntz"
    )
    assert filters.filter_dates(df, {"d": ("2018-01-01", "2018-06-30")}).count() == 1


def test_filter_request_skips_unknown_columns_and_bad_ranges(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 2.0)], "k string, v double")
    spec = filters.FilterSpec(categorical={"k": "a", "missing": "x"}, numerical={"v": [0, 5], "w": [1]})
    assert filters.apply_filters(df, spec).count() == 1
    assert filters.filter_report(df, spec).first().asDict() == {"rows_before": 3, "rows_after": 1}


def test_cost_per_lease_null_rules(spark):
    df = spark.createDataFrame(
        [("A", 1.0), ("A", float("nan")), ("B", None), (None, 5.0), ("A", -0.5)], "lease string, cost_usd double"
    )
    got = {r["lease"]: r["total_cost"] for r in kpis.cost_per_lease(df, "lease", "cost_usd").collect()}
    assert got == {"A": 0.5, "B": 0.0}


def test_distributed_positions_match_a_sort(spark):
    rng = np.random.default_rng(11)
    keys = rng.permutation(2000).tolist()
    df = spark.createDataFrame([(int(k),) for k in keys], "k long").repartition(7)
    got = {r["k"]: r["position"] for r in positions(df, [F.col("k")]).collect()}
    assert got == {k: k for k in range(2000)}
    ranks = {r["k"]: r["rank"] for r in ranked(df, [F.col("k").desc()]).collect()}
    assert ranks[1999] == 1 and ranks[0] == 2000


def test_chunk_means_match_brute_force(spark):
    footage = [float(i % 17) if i % 5 else None for i in range(103)]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(footage)], "run_id long, footage_ft double").repartition(5)
    got = {r["chunk"]: (r["rows"], r["mean"]) for r in trends.chunk_means(df, "footage_ft", ["run_id"]).collect()}
    size = max(1, len(footage) // 12)
    for c in range(12):
        part = footage[c * size:(c + 1) * size]
        vals = [v for v in part if v is not None]
        assert got[c][0] == len(part)
        assert got[c][1] == pytest.approx(sum(vals) / len(vals))


def test_linear_trend_matches_least_squares(spark):
    months = [dt.datetime(2020, m, 15) for m in (1, 2, 3, 5, 8)]
    ys = [10.0, 12.5, 11.0, 15.0, 16.0]
    df = spark.createDataFrame(list(zip(months, ys)), "d timestamp_ntz, y double")
    row = trends.linear_trend(df, "d", ["y"]).first()
    slope, intercept = np.polyfit(np.arange(5), ys, 1)
    r = np.corrcoef(np.arange(5), ys)[0, 1]
    assert row["slope"] == pytest.approx(slope) and row["intercept"] == pytest.approx(intercept)
    assert row["r2"] == pytest.approx(r * r) and row["direction"] == "up"
    two = spark.createDataFrame([(months[0], 1.0), (months[1], 2.0)], "d timestamp_ntz, y double")
    assert trends.linear_trend(two, "d", ["y"]).first()["p_value"] == 0.0
    flat = spark.createDataFrame([(m, 3.0) for m in months], "d timestamp_ntz, y double")
    row = trends.linear_trend(flat, "d", ["y"]).first()
    assert (row["p_value"], row["direction"], row["strength"]) == (1.0, "flat", 0.0)


def test_adaptive_grain_follows_span(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 0), 1.0), (dt.datetime(2024, 2, 1, 1, 0), 3.0)], "d timestamp_ntz, v double"
    )
    assert {r["grain"] for r in trends.adaptive_resample(df, "d", ["v"]).collect()} == {"daily"}


def test_production_around_jobs_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    days = pd.date_range("2020-01-01", periods=120, freq="D")
    readings = [(w, d.to_pydatetime(), float(rng.integers(0, 100)) if rng.random() > 0.1 else None)
                for w in (1, 2) for d in days for _ in range(int(rng.integers(1, 3)))]
    rdf = spark.createDataFrame(readings, "well_id long, reading_date timestamp_ntz, oil_bbl double")
    jobs = [(10, 1, dt.datetime(2020, 2, 15, 14, 0)), (11, 2, dt.datetime(2020, 1, 5)), (12, 1, dt.datetime(2021, 1, 1))]
    jdf = spark.createDataFrame(jobs, "job_id long, well_id long, job_date timestamp_ntz")
    got = {r["job_id"]: r for r in wells.production_around_jobs(jdf, rdf).collect()}
    pdf = pd.DataFrame(readings, columns=["well_id", "reading_date", "oil_bbl"])
    for job_id, well, when in jobs:
        d = pd.Timestamp(when.date())
        w = pdf[pdf.well_id == well]
        before = w[(w.reading_date >= d - pd.Timedelta(days=30)) & (w.reading_date <= d - pd.Timedelta(days=1))].oil_bbl.dropna()
        after = w[(w.reading_date >= d + pd.Timedelta(days=1)) & (w.reading_date <= d + pd.Timedelta(days=30))].oil_bbl.dropna()
        assert got[job_id]["n_before"] == len(before) and got[job_id]["n_after"] == len(after)
        if len(before):
            assert got[job_id]["mean_before"] == pytest.approx(before.mean())
        else:
            assert got[job_id]["mean_before"] is None


def test_well_name_normalization(spark):
    df = spark.createDataFrame([(" mar 0000123 ",), ("MAR-0000123",), ("mar  0000123",)], "n string")
    assert {r[0] for r in df.select(wells.normalize_well_name(F.col("n"))).collect()} == {"MAR-0000123"}


def test_top_categories_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("",), (None,)], "t string")
    got = [(r["rank"], r["value"], r["count"]) for r in categories.top_categories(df, ["t"], 3).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "", 1), (3, "a", 1)]


def test_paginate_positions_and_totals(spark):
    df = spark.createDataFrame([(i,) for i in range(250)], "k long").repartition(4)
    page = paging.paginate(df, ["k"], 200, 100).collect()
    assert [r["row_number"] for r in page] == list(range(201, 251))
    assert [r["k"] for r in page] == list(range(200, 250))
    assert {(r["total_rows"], r["total_pages"]) for r in page} == {(250, 3)}


def test_json_safe_timestamps(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 2, 3, 4, 5), float("inf")), (dt.datetime(2020, 1, 2, 3, 4, 5, 120000), 1.5)],
        "t timestamp_ntz, x double",
    )
    got = [tuple(r) for r in paging.json_safe(df).collect()]
    assert got == [("2020-01-02T03:04:05", None), ("2020-01-02T03:04:05.120000", 1.5)]


def test_distributed_quantiles_match_numpy(spark):
    from wellmetrics.operators.common import distributed_quantiles, grouped_stats

    rng = np.random.default_rng(1)
    rows = []
    for _ in range(6000):
        # One group holds most rows, with many repeated values, as a hot key would.
        g = "hot" if rng.random() < 0.7 else str(rng.integers(0, 5))
        v = float(np.round(rng.gamma(2, 3), 1)) if rng.random() > 0.05 else None
        rows.append((g, v))
    rows += [("single", 5.0), ("five", 1.0), ("five", 2.0), ("five", 3.0), ("five", 4.0), ("five", 100.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(6)
    probs, names = (0.25, 0.5, 0.75), ("q1", "median", "q3")
    got = {r["g"]: (r["q1"], r["median"], r["q3"]) for r in distributed_quantiles(df, ["g"], "value", probs, names).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "value"]).dropna()
    for g, part in pdf.groupby("g"):
        assert got[g] == pytest.approx(tuple(np.quantile(part["value"], probs)))
    assert "empty" not in got
    counted = grouped_stats(df, ["g"], [F.count("value").alias("n")], "value", probs, names)
    by_group = {r["g"]: (r["n"], r["q1"], r["median"], r["q3"]) for r in counted.collect()}
    assert by_group["empty"] == (0, None, None, None)
    assert {g: v[1:] for g, v in by_group.items() if v[0]} == got


def test_ranked_within_matches_a_window(spark):
    from pyspark.sql import Window

    from wellmetrics.operators.common import ranked_within

    rng = np.random.default_rng(9)
    rows = [("big" if rng.random() < 0.8 else "small", int(rng.integers(0, 10**6)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, c long, id long").repartition(5)
    order = [F.col("c").desc(), F.col("id")]
    got = {r["id"]: r["rank"] for r in ranked_within(df, ["g"], order).collect()}
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_per_well_decline_matches_numpy(spark):
    from wellmetrics.operators.trends import fit_buckets, monthly_buckets

    rows = []
    for well, slope in ((1, -3.0), (2, 0.5)):
        for m in (1, 2, 4, 7):
            for day in (3, 17):
                rows.append((well, dt.datetime(2021, m, day), 100.0 + slope * m + day * 0.1))
    df = spark.createDataFrame(rows, "well_id long, reading_date timestamp_ntz, oil_bbl double")
    fits = {r["well_id"]: r for r in fit_buckets(monthly_buckets(df, "reading_date", ["oil_bbl"], ["well_id"]), ["well_id", "column_name"]).collect()}
    for well in (1, 2):
        means = [np.mean([v for w, d, v in rows if w == well and d.month == m]) for m in (1, 2, 4, 7)]
        slope, intercept = np.polyfit(np.arange(4), means, 1)
        assert fits[well]["slope"] == pytest.approx(slope) and fits[well]["intercept"] == pytest.approx(intercept)
    assert fits[1]["direction"] == "down" and fits[2]["direction"] == "up"


def test_monthly_counts_fall_back_to_text_dates(spark):
    df = spark.createDataFrame(
        [("2020-01-05", "x"), ("05/01/2020", "y"), ("2020.02.01", None), (None, "z")], "fecha string, nota string"
    )
    got = {(r["column_name"], r["month"]): r["count"] for r in trends.monthly_counts(df).collect()}
    assert got == {("fecha", "2020-01"): 2, ("fecha", "2020-02"): 1}


def test_grouped_trend_line(spark):
    rows = [("A", dt.datetime(2020, m, 1), float(m)) for m in (1, 2, 3)] + [("B", dt.datetime(2020, 1, 1), 5.0)]
    df = spark.createDataFrame(rows, "g string, d timestamp_ntz, y double")
    got = {(r["g"], r["month"]): (r["x"], r["fitted"], r["label"]) for r in trends.trend_line(df, "d", "y", ["g"]).collect()}
    assert got[("A", "2020-03")][0] == 2 and got[("A", "2020-03")][1] == pytest.approx(3.0)
    assert got[("A", "2020-01")][2] == "strong" and got[("B", "2020-01")][1:] == (None, None)


def test_approximate_profile_within_five_percent(spark):
    from wellmetrics.operators import profiling

    rng = np.random.default_rng(2)
    rows = [(int(i), float(rng.integers(0, 5000)) if i % 7 else float("nan"), f"w{rng.integers(0, 300)}",
             dt.datetime(2020, 1, 1) + dt.timedelta(minutes=int(rng.integers(0, 20000))), None)
            for i in range(30000)]
    df = spark.createDataFrame(rows, "id long, v double, s string, t timestamp_ntz, empty double")
    exact = {r["column_name"]: r["distinct_count"] for r in profiling.profile_columns(df).collect()}
    approx = {r["column_name"]: r for r in profiling.approx_profile_columns(df).collect()}
    for name, n in exact.items():
        assert abs(approx[name]["distinct_approx"] - n) <= 0.05 * n
    assert approx["empty"]["distinct_approx"] == 0 and approx["v"]["nulls"] == len([r for r in rows if r[0] % 7 == 0])


def test_deep_pages(spark):
    df = spark.createDataFrame([(i % 97, i) for i in range(400)], "k long, id long").repartition(3)
    page = paging.paginate(df, ["k"], 200, 50).collect()
    want = sorted([(i % 97, i) for i in range(400)])[200:250]
    assert {r["row_number"]: (r["k"], r["id"]) for r in page} == {201 + i: row for i, row in enumerate(want)}
    assert {r["total_pages"] for r in page} == {8}
