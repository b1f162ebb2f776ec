"""Reports that combine several operators, and finding columns through the dictionary."""

from __future__ import annotations

import datetime as dt

import pytest

from wellmetrics.operators import profiling, service_lines, trends
from wellmetrics.operators.filters import FilterSpec, apply_filters
from wellmetrics.plans import ingest
from wellmetrics.plans.tables import job_dictionary


@pytest.fixture
def small_jobs(spark):
    day = dt.datetime(2020, 1, 5)
    rows = [(1, "A", "x", 10.0, 1.0, day), (2, "A", "x", 20.0, 2.0, day), (3, "B", "y", 60.0, None, day)]
    return spark.createDataFrame(rows, "job_id long, lease string, kind string, cost_usd double, qo_after double, job_date timestamp_ntz")


def _rows(df):
    return {(r["section"], r["column_name"], r["metric"]): (r["number"], r["text"]) for r in df.collect()}


def test_dataset_report_ties_values_to_counts(small_jobs):
    got = _rows(profiling.profile_dataset(small_jobs, ids=["job_id"]))
    assert got["top_values", "lease", "top_1"] == (2.0, "A")
    assert got["top_values", "lease", "top_2"] == (1.0, "B")
    assert got["numeric_summary", "cost_usd", "median"] == (20.0, None)
    assert ("numeric_summary", "job_id", "mean") not in got
    assert got["columns", "job_id", "rows"] == (3.0, None)


def test_mentions_report(small_jobs):
    got = _rows(profiling.profile_mentions(small_jobs, "¿Qué RELACIÓN hay entre cost usd y qo_after? Agrupar por lease"))
    assert got["numeric_summary", "cost_usd", "max"] == (60.0, None)
    assert got["correlations", "cost_usd ~ qo_after", "abs_r"][0] == pytest.approx(1.0)
    assert got["group_overview", "A", "cost_usd_sum"] == (30.0, None)


@pytest.mark.parametrize("question, reports", [
    ("cost_usd and qo_after by lease", set()),
    ("correlation of cost_usd and qo_after", {"correlations"}),
    ("correlación de cost_usd", set()),
    ("cost_usd, group by lease", {"group_overview"}),
    ("relacion de cost_usd y qo_after por grupo de lease", {"correlations", "group_overview"}),
])
def test_questions_get_what_they_ask_for(small_jobs, question, reports):
    found = {key[0] for key in _rows(profiling.profile_mentions(small_jobs, question))}
    assert found & {"correlations", "group_overview"} == reports and "numeric_summary" in found


def test_topic_report_understands_aliases(spark, sf0001, small_jobs):
    dictionary = job_dictionary(spark, sf0001)
    question = "¿Cuál es el costo por activo?"
    assert profiling.topic_columns(small_jobs, question, dictionary)[:2] == ["cost_usd", "lease"]
    got = _rows(profiling.profile_topic(small_jobs, question, dictionary))
    assert got["topic_numeric", "cost_usd", "mean"] == (30.0, None)
    assert got["topic_values", "lease", "top_1"] == (pytest.approx(200 / 3), "A")


def test_service_line_run_keeps_bins_apart(small_jobs):
    got = service_lines.run_kpis(small_jobs, "stimulation", names=["NumericDistribution", "TotalCost"], ids=["job_id"]).collect()
    bins = [r["key"] for r in got if r["kpi"] == "NumericDistribution" and r["metric"] == "count"]
    assert len(bins) == len(set(bins)) and all("bin " in k for k in bins)
    assert not any(k.startswith("job_id") for k in bins)
    assert [r["value"] for r in got if r["kpi"] == "TotalCost"] == [90.0]


def test_service_line_run_by_group_and_with_own_functions(small_jobs):
    own = {"Jobs": lambda df: df.groupBy("lease").count()}
    got = service_lines.run_kpis(small_jobs, "stimulation", names=["Jobs", "StatisticalSummary"], by=["lease"], functions=own, ids=["job_id"]).collect()
    assert {(r["lease"], r["value"]) for r in got if r["kpi"] == "Jobs"} == {("A", 2.0), ("B", 1.0)}
    means = {r["lease"]: r["value"] for r in got if r["kpi"] == "StatisticalSummary" and r["key"] == "cost_usd" and r["metric"] == "mean"}
    assert means == {"A": 15.0, "B": 60.0}


def test_trends_keep_columns_and_groups_without_values(spark, small_jobs):
    empty = small_jobs.selectExpr("*", "cast(null as double) as nothing")
    got = {r["column_name"]: r["buckets"] for r in trends.linear_trend(empty, "job_date", ["cost_usd", "nothing"]).collect()}
    assert got == {"cost_usd": 1, "nothing": 0}
    by = {r["lease"]: (r["buckets"], r["grain"]) for r in trends.grouped_trend(small_jobs, "job_date", "qo_after", ["lease"]).collect()}
    assert by == {"A": (1, "daily"), "B": (0, "daily")}


def test_ranges_reach_the_scan(spark, tmp_path):
    rows = [(1.0,), (5.0,), (float("nan"),), (float("inf"),), (None,)]
    spark.createDataFrame(rows, "cost_usd double").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    kept = apply_filters(table, FilterSpec(numerical={"cost_usd": [0, 10]}))
    assert "GreaterThanOrEqual(cost_usd,0.0)" in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r[0] for r in kept.collect()) == [1.0, 5.0]
    open_end = apply_filters(table, FilterSpec(numerical={"cost_usd": [0, float("inf")]}))
    assert sorted(r[0] for r in open_end.collect()) == [1.0, 5.0]


def test_job_table_takes_names_from_file_headers(spark, sf0001, tmp_path):
    outcomes = ingest.load_job_dataset(spark, sf0001)
    ingest.write_job_table(spark, sf0001, outcomes, str(tmp_path / "jobs"))
    written = spark.read.parquet(str(tmp_path / "jobs"))
    assert {"Lease", "Cost (USD)", "job_id"} <= set(written.columns)
    assert written.count() == sum(r["rows_loaded"] for r in outcomes.collect())
