"""Column helpers: p-values, rounding, date parsing, calendar buckets and name similarity."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wellmetrics.functions import (
    parse_date_text,
    parse_decimal_text,
    period_end,
    rint_round,
    student_t_p_value,
    whole_days_between,
)
from wellmetrics.functions.similarity import Candidate, lcs_length, similarity


def _p_by_integration(r: float, n: int) -> float:
    """Two-sided Student-t p-value by numerical integration of the density."""
    nu = n - 2
    t = abs(r) * math.sqrt(nu / (1 - r * r))
    xs = np.linspace(0.0, t, 200001)
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    dens = c * (1 + xs * xs / nu) ** (-(nu + 1) / 2)
    area = np.trapezoid(dens, xs)
    return 1.0 - 2.0 * area


def test_p_values_match_known_figures(spark):
    cases = [(0.8, 4, 0.2), (0.8, 5, 0.104088), (0.6, 12, 0.039163), (0.22, 79, 0.051394)]
    df = spark.createDataFrame([(r, n) for r, n, _ in cases], "r double, n int")
    got = [row[0] for row in df.select(student_t_p_value(F.col("r"), F.col("n"))).collect()]
    for (_, _, want), p in zip(cases, got):
        assert p == pytest.approx(want, abs=1e-6)


def test_p_values_match_integration(spark):
    rng = np.random.default_rng(7)
    cases = [(float(rng.uniform(-0.95, 0.95)), int(rng.integers(3, 60))) for _ in range(12)]
    df = spark.createDataFrame(cases, "r double, n int")
    got = [row[0] for row in df.select(student_t_p_value(F.col("r"), F.col("n"))).collect()]
    for (r, n), p in zip(cases, got):
        assert p == pytest.approx(_p_by_integration(r, n), abs=1e-5)


def test_rounding_is_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(rint_round(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 2.68, -0.12]


def test_date_text_parsing(spark):
    texts = [" 2015-02-14 ", "09/03/2015", "2015.03.26", "2015-02-26 10:30:00", "31/02/2019",
             "sin fecha", "N/A", "", "null", "??/??/????", "9/3/2015", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date_text(F.col("s"))).collect()]
    assert got[:4] == [dt.datetime(2015, 2, 14), dt.datetime(2015, 3, 9), dt.datetime(2015, 3, 26),
                       dt.datetime(2015, 2, 26, 10, 30)]
    assert all(v is None for v in got[4:])


def test_decimal_text_parsing(spark):
    texts = ["17.60151", " -92.5 ", "+3", ".5", "18,67705", "1e3", "NaN", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal_text(F.col("s"))).collect()]
    assert got == [17.60151, -92.5, 3.0, 0.5, None, None, None, None, None]


def test_week_labels_are_sundays(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 23, 0),), (dt.datetime(2024, 1, 8, 0, 0),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(period_end(F.col("ts"), "weekly")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_whole_day_span(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 2, 1, 1, 0)),
         (dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()] == [30, 0]


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcAB .[]()áÁ", max_size=40), st.text(alphabet="abcAB .[]()áÁ", max_size=40))
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(Candidate.of(a), b) == _lcs_dp(a, b)


def test_similarity_examples():
    pozo = Candidate.of("Pozo")
    assert round(similarity(pozo, "Pozos"), 1) == 88.9
    assert similarity(pozo, "Pozx") == 75.0
    assert similarity(Candidate.of(""), "") == 0.0
