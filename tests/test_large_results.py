"""Ways of working that keep large tables and long texts out of single tasks give the same results as plain ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wellmetrics.operators import categories, paging, profiling, stats


@pytest.mark.parametrize("offset, limit", [(0, 7), (95, 30), (290, 20), (400, 5)])
def test_deep_pages_equal_shallow_ones(spark, monkeypatch, offset, limit):
    source = random.Random(2)
    # Few distinct keys, nulls and repeated rows, so pages begin and end among equal keys.
    rows = [(source.choice([None, 1, 2, 3]), source.choice([None, "a", "b"]), source.randint(0, 20)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(6)
    want = [tuple(r) for r in paging.paginate(df, ["a", "b"], offset, limit).collect()]
    monkeypatch.setattr(paging, "DEEP", -1)
    assert [tuple(r) for r in paging.paginate(df, ["a", "b"], offset, limit).orderBy("row_number").collect()] == want
    assert len(want) == max(0, min(limit, 300 - offset))


def test_long_texts_are_counted_exactly(spark):
    head = "x" * 70
    texts = [head + "b"] * 3 + [head + "a"] * 3 + ["short"] * 3 + [head] + ["é" * 64] * 2 + [None, ""] + [f"{head}{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(t, "same") for t in texts], "note string, kind string").repartition(5)
    got = [tuple(r) for r in categories.top_categories(df, k=6).orderBy("column_name", "rank").collect()]
    want = sorted(((-texts.count(t), t) for t in set(texts) - {None}))[:6]
    assert got == [("kind", 1, "same", len(texts))] + [("note", i + 1, t, -n) for i, (n, t) in enumerate(want)]
    profile = {r["column_name"]: r["distinct_count"] for r in profiling.profile_columns(df).collect()}
    assert profile == {"note": len(set(texts) - {None}), "kind": 1}


def test_outliers_of_a_hot_group(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.standard_t(2, 4000), 1)
    rows = [("hot" if i % 4 else "cold", float(v)) for i, v in enumerate(values)] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for r in stats.grouped_summary(df, ["v"], ["g"]).collect():
        part = np.array([v for g, v in rows if g == r["g"] and v is not None])
        if not len(part):
            assert (r["nulls"], r["outliers"], r["q1"]) == (1, 0, None)
            continue
        q1, q3 = np.quantile(part, [0.25, 0.75])
        out = part[(part < q1 - 1.5 * (q3 - q1)) | (part > q3 + 1.5 * (q3 - q1))]
        assert (r["outliers"], r["outlier_min"], r["outlier_max"]) == (len(out), out.min(), out.max())
