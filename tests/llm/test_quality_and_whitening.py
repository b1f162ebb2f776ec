"""Text quality by held-out accuracy, and whitening of vectors against NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellmetrics.llm.quality import fit_quality, score_quality
from wellmetrics.llm.whitening import exact_products, largest_roots, polynomial_modulo, roots_above, whiten


def _texts(words, n):
    """Made-up prose, and made-up junk of repeated words, signs and capitals."""
    source = random.Random(3)
    for i in range(n):
        body = words(source.randint(30, 90))
        if i % 3 == 0:
            body = source.choice([lambda b: b[:2] * 40, lambda b: [w + "***" for w in b], lambda b: [w.upper() + "!!" for w in b]])(body)
        yield i, " ".join(body), int(i % 3 > 0)


def test_quality_is_learned(spark, words):
    rows = list(_texts(words, 600))
    docs = spark.createDataFrame([(i, text, 0.5) for i, text, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 2], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "score"]
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    unseen = [(found[i] >= 0.5) == good for i, _, good in rows if not i % 2]
    assert len(found) == 600 and np.mean(unseen) > 0.95


def test_quality_of_odd_texts(spark, words):
    rows = [(i, text, good, None if i % 5 else 1.0) for i, text, good in _texts(words, 60)]
    rows += [(100, None, None, None), (101, "", 1, float("nan")), (102, "\n\n", 0, -1.0), (103, "x" * 3_000_000, None, 1e300), (100, None, 3, None)]
    docs = spark.createDataFrame([(i, text, m) for i, text, _, m in rows], "doc_id long, text string, m double")
    labels = spark.createDataFrame([(i, good) for i, _, good, _ in rows], "doc_id long, quality int")
    found = score_quality(docs, fit_quality(docs, labels, metadata=["m"])).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["text"] is None}) == 1


def test_quality_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert all(r["score"] > 0.99 for r in score_quality(docs, fit_quality(docs, labels)).collect())
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def test_exact_arithmetic():
    rng = np.random.default_rng(2)
    x = rng.integers(-(1 << 62), 1 << 62, (50, 3))
    wide = x.astype(object)
    assert (exact_products(x) == wide.T @ wide).all()
    # Eigenvalues 2, 2, 5 and 0.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag(np.array([2, 2, 5, 0], object)) @ turn.T  # four times as large
    p = 2147483647
    want = [1, -36, 8 * 8 + 2 * 8 * 20, -8 * 8 * 20, 0]
    assert polynomial_modulo(matrix, p) == [c % p for c in want]
    assert [roots_above(want, t) for t in (-1, 0, 7, 8, 19, 20)] == [4, 3, 3, 1, 1, 0]
    assert largest_roots(want, 4) == [20 << 192, 8 << 192, 8 << 192]


def _check(rows, found):
    """The coordinates in ``found`` are those of NumPy's eigenvectors, up to their sign."""
    x = np.floor(np.array([v for _, v in rows], float) * 256)
    distinct = np.unique(x, axis=0)
    n, values = len(distinct), np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))[1][:, ::-1]
    want = (x - distinct.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    by_id = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == 4 * len(rows) and {r["n"] for r in found} == {n}
    for k in range(4):
        got = np.array([by_id[i, k + 1]["whitened"] for i, _ in rows])
        assert got * np.sign(got @ want[:, k]) == pytest.approx(want[:, k], abs=1e-8)
        assert by_id[rows[0][0], k + 1]["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
    deviations = ((n * x - distinct.sum(0)) ** 2).sum(1)
    assert [int(by_id[i, 1]["deviation"]) for i, _ in rows] == [int(d) for d in deviations]
    assert max(r["identity_error"] for r in found) < 1e-9


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    # A strong common part, and one vector for a third of the rows.
    data = rng.normal(0, 1, (300, 6)) * [3, 2.5, 1, 0.9, 0.5, 0.1] + 7
    data[:100] = data[0]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(data)]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [1.0] * 5 + [float("nan")]), (904, [float("-inf")] * 6), (905, [1.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit("other")).repartition(4)
    _check(rows, whiten(table).collect())


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(3)], "vec_id long, embedding array<float>")
    found = whiten(line).collect()
    assert [r["component"] for r in found] == [1, 1, 1] and {r["explained"] for r in found} == {1.0}


def test_equal_variances_give_components_at_right_angles(spark):
    corners = [(i, [float(a), float(b), float(c)]) for i, (a, b, c) in enumerate(np.ndindex(2, 2, 2))]
    found = whiten(spark.createDataFrame(corners, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 24 and max(r["identity_error"] for r in found) < 1e-12
