"""Ranks, positions and quantiles of tables that span many partitions, with wide columns kept."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellmetrics.operators import categories, kpis, trends
from wellmetrics.operators.common import distributed_quantiles, positions, ranked_within


@pytest.fixture
def many_partitions(spark):
    """Small advisory partitions, so that adaptive execution merges shuffles by their size."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def _wide(spark, rows=60_000):
    # Text that does not compress and is long for some keys only, so partitions differ in bytes with and without it.
    text = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{i}")), 512) for i in range(4)])
    return spark.range(rows).select(
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("k"),
        "id",
        (F.col("id") % 3).alias("g"),
        F.when(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 300_000, text).alias("note"),
    )


def test_positions_are_dense(many_partitions):
    placed = positions(_wide(many_partitions), [F.col("k"), F.col("id")]).select("k", "id", "position", "note").toPandas()
    want = placed.sort_values(["k", "id"])
    assert list(want["position"]) == list(range(len(placed)))


def test_ranks_within_groups_are_dense(many_partitions):
    ranked = ranked_within(_wide(many_partitions), ["g"], [F.col("k").desc(), F.col("id")]).toPandas()
    for _, part in ranked.groupby("g"):
        ordered = part.sort_values(["k", "id"], ascending=[False, True])
        assert list(ordered["rank"]) == list(range(1, len(part) + 1))


def test_job_reports_rank_every_row_once(many_partitions):
    jobs = _wide(many_partitions).select(
        F.concat(F.lit("well "), F.col("id").cast("string")).alias("well_name"), F.col("k").cast("double").alias("cost_usd")
    )
    costs = kpis.average_cost_per_well(jobs).toPandas()
    assert sorted(costs["rank"]) == list(range(1, len(costs) + 1))
    counts = categories.category_counts(jobs, ["well_name"]).toPandas()
    assert sorted(counts["rank"]) == list(range(1, len(counts) + 1))
    runs = trends.chunk_means(jobs, "cost_usd", ["well_name"], 7).toPandas()
    assert set(runs["rows"]) == {60_000 // 7} and len(runs) == 7


def test_quantiles_match_numpy(many_partitions):
    values = _wide(many_partitions).select("g", F.col("k").cast("double").alias("v"))
    got = {r["g"]: (r["a"], r["b"]) for r in distributed_quantiles(values, ["g"], "v", (0.25, 0.9), ("a", "b")).collect()}
    frame = values.toPandas()
    for g, part in frame.groupby("g"):
        assert got[g] == pytest.approx(tuple(np.quantile(part["v"], [0.25, 0.9])))
