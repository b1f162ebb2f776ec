"""Packing documents into fixed-length training sequences: best fit under conflicts.

A document goes to the open sequence (bin) with the least room that still holds it and with which it does not
conflict. Bins are kept ordered by their remaining room, and each carries two bitmaps, of the sources and of the
duplicate clusters it holds. The search starts at the tightest bin that is large enough and moves to its
successors until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmetrics.sources.storage import saved

#: Tokens per sequence, and pieces that are packed together in one task.
CAPACITY = 4096
PIECES_PER_SHARD = 8192


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The bin of each piece ``(length, source, cluster)``, taken in the given order; negative marks mean none.

    Pieces of one source, or of one duplicate cluster, never share a bin.
    """
    room: list[tuple[int, int]] = []  # remaining room and bin, in order
    sources: list[int] = []
    clusters: list[int] = []
    chosen = []
    for length, source, cluster in pieces:
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        at = bisect_left(room, (length, -1))
        while at < len(room):
            held = room[at][1]
            if not (sources[held] & source_bit or clusters[held] & cluster_bit):
                break
            at += 1
        if at < len(room):
            left, held = room.pop(at)
            sources[held] |= source_bit
            clusters[held] |= cluster_bit
        else:
            left, held = capacity, len(sources)
            sources.append(source_bit)
            clusters.append(cluster_bit)
        if left > length:
            insort(room, (left - length, held))
        chosen.append(held)
    return chosen


def pack_documents(
    docs: DataFrame,
    length: str,
    source: str,
    cluster: str,
    id_column: str = "doc_id",
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assigns every token of every row of ``docs`` to a place in a sequence of ``capacity`` tokens.

    ``length``, ``source`` and ``cluster`` name columns: tokens of the document, where it comes from, and its
    group of duplicates. Two documents of one source or cluster never share a sequence; a null source or cluster
    conflicts with nothing. A document longer than a sequence is cut: its full-length pieces are sequences
    of their own (shard -1) and the rest is packed like any other document. Empty documents and null lengths take no
    place and give no row.

    Returns one row per piece: ``shard``, ``bin`` (both name the sequence), ``start`` (place in it), the id,
    ``piece`` (from 0), ``piece_start`` (first token in the document) and ``n_tokens``. Rows are dealt to shards by a
    hash, so a common source is spread over all of them, and each shard is packed in one task from lengths
    and marks alone.
    """
    kind = dict(docs.dtypes)[id_column]
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(length).cast("long").alias("total"),
        F.xxhash64(source).alias("source"),
        F.xxhash64(cluster).alias("cluster"),
        F.col(source).isNull().alias("any_source"),
        F.col(cluster).isNull().alias("any_cluster"),
    ).where("total > 0")
    # Lengths may be costly to compute, and the rows are needed three times.
    rows = saved(rows)
    shards = max(1, -(-rows.count() // pieces_per_shard))
    full = rows.where(F.col("total") >= capacity).select("id", F.explode(F.sequence(F.lit(1).cast("long"), F.floor(F.col("total") / capacity))).alias("n"))
    full = full.select(
        F.lit(-1).cast("long").alias("shard"),
        F.monotonically_increasing_id().alias("bin"),
        F.lit(0).cast("long").alias("start"),
        "id",
        (F.col("n") - 1).alias("piece"),
        ((F.col("n") - 1) * capacity).alias("piece_start"),
        F.lit(capacity).cast("long").alias("n_tokens"),
    )
    rest = rows.withColumns({"piece": F.floor(F.col("total") / capacity), "n_tokens": F.col("total") % capacity})
    rest = rest.where("n_tokens > 0").withColumn("shard", F.pmod(F.xxhash64("id", "total", "cluster"), F.lit(shards)))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["n_tokens", "id"], ascending=[False, True], kind="stable")
        source_marks = np.where(frame["any_source"], -1, pd.factorize(frame["source"])[0])
        cluster_marks = np.where(frame["any_cluster"], -1, pd.factorize(frame["cluster"])[0])
        pieces = list(zip(frame["n_tokens"].tolist(), source_marks.tolist(), cluster_marks.tolist(), strict=True))
        frame["bin"] = best_fit(pieces, capacity)
        frame["start"] = frame.groupby("bin")["n_tokens"].cumsum() - frame["n_tokens"]
        frame["piece_start"] = frame["piece"] * capacity
        return frame[["shard", "bin", "start", "id", "piece", "piece_start", "n_tokens"]]

    packed = rest.groupBy("shard").applyInPandas(
        pack, f"shard long, bin long, start long, id {kind}, piece long, piece_start long, n_tokens long"
    )
    return full.unionByName(packed).withColumnRenamed("id", id_column)
