"""Groups of nearly parallel embedding vectors, found through short binary codes.

Iterative quantisation learns rotations after which the signs of a vector's coordinates are balanced and change
little between close vectors. Substrings of these codes are the keys of several Hamming tables; vectors that meet in
any table are compared by their original coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmetrics.llm.components import comparison_cells, component_labels
from wellmetrics.llm.similar_sets import linked_roots
from wellmetrics.sources.storage import saved

#: Vectors that the rotations are learned on, and rounds of learning.
SAMPLE = 10_000
ROUNDS = 30
#: Vectors that share a table's key on average, the chance that a pair at the threshold shares none, and vectors
#: compared with each other in one task.
PER_KEY = 256
MISS = 0.002
VECTORS_PER_CELL = 1024


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """A rotation whose coordinates' signs lose least of the sample's vectors."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.sign(sample @ rotation).T @ sample)
        rotation = (left @ right).T
    return rotation


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits per key and number of tables for so many vectors.

    Two vectors at the threshold agree in a sign with probability ``1 - angle / pi``.
    """
    bits = min(max(round(math.log2(max(vectors, 1) / PER_KEY)), 2), 30)
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - agree))


def near_vectors(
    embeddings: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(<id>, n_links, component_id, kept)`` for every row of ``embeddings``.

    Rows are linked when the cosine of their vectors, in double precision, is at least ``cosine``. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    rows whose own id that is. Vectors that are null, empty or zero or hold null or non-finite numbers are
    linked with nothing, as are vectors of different lengths. Rows with equal vectors are compared once, with
    their number; repeated rows each keep their row. No link below the threshold is reported; one above it is
    missed with a probability of about ``MISS`` at the threshold and less beyond it.
    """
    kind = dict(embeddings.dtypes)[id_column]
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("v", F.when(sound, F.transform("v", lambda x: x + F.lit(0.0))))
    rows = saved(rows.withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v"))))
    distinct = rows.where("node is not null").groupBy("node")
    distinct = saved(distinct.agg(F.first("v").alias("v"), F.count("*").alias("times"), F.min("id").alias("first_id")))

    bits, tables = table_shape(distinct.count(), cosine)
    picked = distinct.select("v", F.size("v").alias("size"), F.xxhash64("node").alias("pick")).orderBy("pick").limit(SAMPLE)
    by_size: dict[int, list] = {}
    for row in picked.collect():
        by_size.setdefault(row["size"], []).append(row["v"])
    rotations = {}
    for size, vectors in by_size.items():
        sample = np.array([unit(np.array(v)) for v in vectors])
        centre = sample.mean(0)
        needed = math.ceil(bits * tables / size)
        # Learned around the mean, so that a common direction does not decide most signs; but the signs are those of
        # the vectors themselves, as angles seen from the mean are wider than the tables are planned for.
        rotations[size] = np.hstack([learn_rotation(sample - centre, seed) for seed in range(needed)])
    shared = embeddings.sparkSession.sparkContext.broadcast(rotations)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            codes = []
            for vector in batch.column(1):
                v = np.array(vector.as_py())
                # Sizes absent from the sample have one key for all their vectors in each table.
                rotation = shared.value.get(len(v), np.zeros((len(v), bits * tables)))
                signs = unit(v) @ rotation[:, : bits * tables] > 0
                codes.append((signs.reshape(tables, bits) @ powers).tolist())
            columns = [*batch.columns, pa.array(codes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "v", "times", "codes"])

    coded = saved(distinct.select("node", "v", "times").mapInArrow(keys, "node long, v array<double>, times long, codes array<long>"))
    met = coded.select("node", F.posexplode("codes").alias("table", "code"), F.size("v").alias("size"))
    met = met.select("node", "table", F.struct("table", "code", "size").alias("bucket"))
    cells = comparison_cells(met, "bucket", "node", VECTORS_PER_CELL).join(coded, "node")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array([unit(np.asarray(v)) for v in frame["v"]])
        nodes, chunk, codes = frame["node"].to_numpy(), frame["chunk"].to_numpy(), np.array(frame["codes"].tolist())
        links = vectors @ vectors.T >= cosine
        np.fill_diagonal(links, False)
        if frame["cell_a"].iat[0] != frame["cell_b"].iat[0]:
            links &= chunk[:, None] != chunk[None, :]
        # A pair that already met in an earlier table was counted there.
        for earlier in range(frame["table"].iat[0] if links.any() else 0):
            links &= codes[:, None, earlier] != codes[None, :, earlier]
        found = links.any(axis=1)
        roots = linked_roots(links)
        counts = links @ frame["times"].to_numpy()
        return pd.DataFrame({"a": nodes[found], "b": nodes[roots[found]], "links": counts[found]})

    links = saved(cells.groupBy("bucket", "cell_a", "cell_b").applyInPandas(compare, "a long, b long, links long"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    labels = component_labels(links.select("a", "b"))
    smallest = distinct.join(labels, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labels.join(smallest, "component").select("node", "component_id")
    found = distinct.select("node", "times", "first_id").join(counts, "node", "left").join(groups, "node", "left")
    found = saved(found.select(
        "node",
        (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    ))
    result = rows.select("id", "node").join(found, "node", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").cast(kind).alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def unit(v: np.ndarray) -> np.ndarray:
    """The vector at length one; scaled first so that squares neither overflow nor vanish."""
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)
