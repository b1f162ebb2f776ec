"""Shared steps for grouping operators: joins by size, connected components, and splitting large groups into
bounded cells for pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmetrics.sources.storage import saved


#: Rows of a few numbers that one task goes through.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: int) -> int:
    return 1 + rows // ROWS_PER_TASK


def gathered(df: DataFrame) -> DataFrame:
    """A saved table of few narrow columns in as many partitions as its rows need, so that small tables do not
    make each later step start, and write files for, all the partitions of a large shuffle."""
    df = saved(df)
    return df.coalesce(tasks_for(df.count()))


def sized_for_join(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """A saved table of few narrow columns, marked for broadcast if it has at most ``most_rows`` rows; else as
    it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``: the smallest node reachable.

    Alternates two rewritings until nothing changes: each node's larger neighbours are linked to its
    smallest neighbour, then each node's smaller neighbours (and itself) are. Paths halve in length with
    every pass, the number of edges never grows, and no node's neighbours are gathered in one place:
    minima are aggregated before the shuffle. Self-links and repeated edges are allowed; an empty input
    gives an empty result.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, _fingerprint(links)
    while now != before:
        # The number of links never grows, so the tasks of a round can follow it.
        tasks = tasks_for(now[0])
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        stars = small.coalesce(tasks).unionByName(lowest.select("u", F.col("m").alias("v")).coalesce(tasks))
        links = saved(stars.distinct().coalesce(tasks))
        before, now = now, _fingerprint(links)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Tells one set of links from another."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def comparison_cells(members: DataFrame, group: str, salt: str | Column, most: int) -> DataFrame:
    """The rows of ``members`` dealt to cells in which all pairs of a group meet, with bounded cells.

    A group of at most ``most`` rows is one cell. A larger one is cut into chunks by the hash of ``salt``,
    and each pair of chunks is a cell, so a row is repeated once per chunk and no row is left out. Chunks are only
    bounded if ``salt`` differs between the rows of a group. Adds
    ``cell_a``, ``cell_b`` (the pair of chunks) and ``chunk``; within a cell with ``cell_a <> cell_b`` only
    rows of different chunks are to be compared. ``group`` must not be null.
    """
    sizes = saved(members.groupBy(group).agg(F.count("*").alias("group_rows")).where("group_rows > 1"))
    dealt = members.join(sizes, group).withColumn("chunks", F.ceil(F.col("group_rows") / most).cast("int"))
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64(salt, F.lit(7)), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return dealt.select(
        *members.columns,
        "chunk",
        F.least("chunk", "other").alias("cell_a"),
        F.greatest("chunk", "other").alias("cell_b"),
    )
