"""Formula KPIs, service-line runs and header standardization on made-up tables."""

from __future__ import annotations

import pytest

from wellmetrics.operators import headers, service_lines


@pytest.fixture(scope="module")
def jobs(spark):
    rows = [("A", 10.0, 0.0, 1.0, 2.0), ("A", 20.0, 0.0, 3.0, None), ("B", 5.0, 2.0, None, 1.0)]
    return spark.createDataFrame(rows, "lease string, cost_usd double, fluid double, acid_m3 double, solvent_m3 double")


def test_service_line_run_rejects_unknown_names(jobs):
    with pytest.raises(ValueError):
        service_lines.run_kpis(jobs, " Stimulation ", names=["Nope"])


def test_header_matching_and_collisions(spark):
    candidates = headers.dictionary_candidates([("Well ID", ["Pozo", "Nombre Pozo"]), ("Cost (USD)", ["Costo USD"])])
    raw = spark.createDataFrame(
        [(1, 0, "Pozos"), (1, 1, "Costo USD"), (1, 2, "Pozo"), (2, 0, "Pozx"), (2, 1, "")],
        "file_id long, position int, raw_header string",
    )
    matches = headers.match_names(raw, "raw_header", candidates, 75.0)
    got = {r["raw_header"]: (r["canonical_name"], r["matched_text"]) for r in matches.collect()}
    assert got["Pozos"] == ("Well ID", "Pozo") and got["Pozx"][0] is None and got[""][0] is None
    std = {(r["file_id"], r["position"]): r for r in headers.standardize_headers(raw, matches).collect()}
    assert std[(1, 0)]["collision"] and std[(1, 2)]["collision"] and not std[(1, 1)]["collision"]
    assert std[(1, 1)]["file_rejected"] and not std[(2, 0)]["file_rejected"]
    assert std[(2, 0)]["standard_name"] == "Pozx"


def test_standardize_columns_raises_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Pozo` int, `Pozos` int")
    with pytest.raises(ValueError):
        headers.standardize_columns(df, headers.dictionary_candidates([("Well ID", ["Pozo"])]))


def test_standardize_columns_renames_matched_headers(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "`Pozo` int, `Costo USD` double, `Notas` string")
    candidates = headers.dictionary_candidates([("Well ID", ["Pozo"]), ("Cost (USD)", ["Costo USD"])])
    out = headers.standardize_columns(df, candidates, overrides={"Notas": "Remarks"})
    assert out.columns == ["Well ID", "Cost (USD)", "Remarks"]
