"""Groups of documents whose shingle sets are similar: a Jaccard join filtered by several token orders.

Order all shingles at random: two sets with similarity ``s`` have the same first shingle with probability ``s``.
Under several independent orders at once, unrelated sets hardly ever agree, even if they share a passage.
Candidates must agree on the first shingle under each of ``ORDERS`` orders together; this filter is repeated with
fresh orders until a pair at the threshold passes none of them with a probability below ``MISS``. Only then are
whole sets compared, exactly.

Ranking every shingle under every order is dear for long texts. Sets from ``LONG_SET`` shingles on are dealt to bins
instead, whose first shingles agree with the same probability. Similar sets are of similar size, so sets a little
shorter are filtered both ways and no pair falls between the two.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmetrics.llm.components import component_labels, gathered, sized_for_join
from wellmetrics.llm.hashing import LONGEST, RangeHash, mixed
from wellmetrics.sources.storage import saved

#: Orders that a filter intersects, and the chance that a pair just at the threshold passes no filter.
ORDERS = 7
MISS = 1e-7
#: Sets compared with each other in one task, and sets that all cells of a larger cluster share.
SETS_PER_CELL = 512
SHARED_SETS = 32
#: Shingles from which a set is dealt to bins, and bytes of texts whose words are hashed together.
LONG_SET = 64
HASHED_TOGETHER = 1 << 15

_FACTOR = 0xD6E8FEB86659FD93
_FACTORS = np.array([pow(_FACTOR, i, 1 << 64) for i in range(ORDERS, -1, -1)], np.uint64)

_BLANK = re.compile(rb"[\t-\r ]")
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word; words are separated by blanks, tabs and line breaks."""
    parts, start = [], 0
    while start < len(text):
        cut = min(len(text), start + LONGEST)
        if cut < len(text) and not (text[cut - 1 : cut].isspace() or text[cut : cut + 1].isspace()):
            # Cut before the last word begun.
            cut -= len(text[start:cut].rsplit(None, 1)[-1])
        if cut == start:
            blank = _BLANK.search(text, start)
            cut = blank.start() if blank else len(text)
            parts.append(long_word_hash(text[start:cut]))
        else:
            data = np.frombuffer(text, np.uint8, cut - start, start)
            inside = np.concatenate([[False], ~_SPACE[data], [False]])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            parts.append(RangeHash(data).ranges(edges[::2], edges[1::2]))
        start = cut
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def long_word_hash(word: bytes) -> np.ndarray:
    """One hash for a word too long to be hashed at once, from those of its pieces."""
    total = np.full(1, np.uint64(len(word)))
    for start in range(0, len(word), LONGEST):
        data = np.frombuffer(word, np.uint8, min(LONGEST, len(word) - start), start)
        total = mixed(total * np.uint64(0xD6E8FEB86659FD93) + RangeHash(data).ranges(np.array([0]), np.array([len(data)])))
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A text with fewer words gives one shingle of them all; one without words gives none.
    """
    words = word_hashes(lowered(text))
    return distinct(run_hashes(words, min(size, len(words)))) if len(words) else words


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    total = np.full(max(len(words) - size + 1, 0), np.uint64(size))
    for i in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[i : len(total) + i]
    return mixed(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """The ``shingle_set`` of each text; the words of short texts are hashed together."""
    waiting, length = [], 0
    for text in texts:
        if len(text or "") >= HASHED_TOGETHER:
            yield from sets_together(waiting, size)
            yield shingle_set(text, size)
            waiting, length = [], 0
            continue
        waiting.append(lowered(text))
        length += len(waiting[-1])
        if length >= HASHED_TOGETHER:
            yield from sets_together(waiting, size)
            waiting, length = [], 0
    yield from sets_together(waiting, size)


def sets_together(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    words = word_hashes(b"\n".join(texts))
    runs = run_hashes(words, size)
    end = 0
    for text in texts:
        start, end = end, end + len(text.split())
        if end - start >= size:
            yield distinct(runs[start : end - size + 1])
        else:
            yield run_hashes(words[start:end], end - start) if end > start else words[:0]


def filters_needed(threshold: float) -> int:
    """Filters after which a pair at the threshold has failed them all with probability ``MISS`` at most."""
    return max(1, math.ceil(math.log(MISS) / math.log(1 - min(threshold, 0.999) ** ORDERS)))


def random_orders(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """The orders of all filters: a shingle's rank is its hash with some bits flipped, times an odd factor."""
    random = np.random.default_rng(7)
    flips = random.integers(0, 1 << 32, filters * ORDERS, dtype=np.uint32)
    factors = random.integers(0, 1 << 31, filters * ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return flips, factors


def first_shingles(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each filter, a hash of the first shingles under its orders."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    first = np.full(len(flips), 0xFFFFFFFF, np.uint32)
    # Few ranks at a time, in the same place, so that they stay in the processor's cache.
    space = np.empty((min(len(short), 128), len(flips)), np.uint32)
    for low in range(0, len(short), 128):
        part = short[low : low + 128]
        ranks = np.bitwise_xor(part, flips, out=space[: len(part)])
        ranks *= factors
        np.minimum(first, ranks.min(axis=0), out=first)
    return filter_keys(first)


def filter_keys(first: np.ndarray) -> np.ndarray:
    """For each filter, a hash of its ``ORDERS`` first shingles."""
    number = np.arange(len(first) // ORDERS, dtype=np.uint64)
    return mixed(number * _FACTORS[0] + first.reshape(-1, ORDERS) @ _FACTORS[1:])


@lru_cache(maxsize=1024)
def dealing_turns(first: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """The turns from ``first`` on, as the high half of a rank, and the bits that each flips."""
    turn = np.arange(first, after, dtype=np.uint64)[:, None]
    return turn << np.uint64(32), (mixed(turn + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def first_in_bins(shingles: np.ndarray, filters: int) -> np.ndarray:
    """For each filter, a hash of the first shingles in its bins.

    In each turn every shingle falls into one bin, at random. A bin keeps the least of the first turn that reaches
    it, and turns are added until every bin has one, so two sets agree in a bin as often as under a random order.
    """
    bins = filters * ORDERS
    empty = np.uint64((1 << 64) - 1)
    first = np.full(bins, empty)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    # So many shingles leave a bin empty once in 8,000 times.
    turns = -(-9 * bins // len(shingles))
    done = 0
    while first.max() == empty:
        turn, flips = dealing_turns(done, done + turns)
        dealt = short ^ flips
        dealt *= np.uint32(0x9E3779B1)
        dealt ^= dealt >> np.uint32(15)
        dealt *= np.uint32(0x85EBCA77)
        dealt ^= dealt >> np.uint32(13)
        dealt *= np.uint32(0xC2B2AE3D)
        ranks = dealt * np.uint64(bins)
        bin_of = (ranks >> np.uint64(32)).view(np.int64)
        # What is left below the bin's number orders the shingles of one turn.
        ranks &= np.uint64(0xFFFFFFFF)
        ranks |= turn
        np.minimum.at(first, bin_of.ravel(), ranks.ravel())
        done += turns
    return filter_keys(first)


def agreement_keys(shingles: np.ndarray, orders: tuple[np.ndarray, np.ndarray], threshold: float) -> np.ndarray:
    """Keys of which two sets at the threshold share one, but for a probability of ``MISS``."""
    keys = []
    if len(shingles) < LONG_SET:
        keys.append(first_shingles(shingles, *orders))
    if len(shingles) >= math.floor(threshold * LONG_SET):
        keys.append(first_in_bins(shingles, len(orders[0]) // ORDERS))
    return np.concatenate(keys)


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square table of which sets have at least ``percent`` per cent of their union in common."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one set only add nothing to an intersection.
    shared = np.bincount(columns, minlength=len(values)) > 1
    rows, columns = rows[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(columns, [low, low + 4096]))
        block = np.zeros((len(sets), 4096), np.float32)
        block[rows[part], columns[part] - low] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def linked_roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the smallest row that it is connected to."""
    links = links | np.eye(len(links), dtype=bool)
    roots = np.arange(len(links))
    while True:
        lower = np.where(links, roots[None, :], len(links)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def chunks_of(rows: str) -> Column:
    """Cells that so many sets are dealt to."""
    return F.ceil(F.col(rows) / SETS_PER_CELL).cast("int")


def chunk_in(chunks: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(7)), F.col(chunks)).cast("int")


def first_cells(members: DataFrame) -> DataFrame:
    """``members(node, id, cluster)`` dealt to cells ``(cluster, cell_a, cell_b)`` of bounded size.

    A cluster that fits is one cell. The cells of a larger one share a few of its sets, so that near copies of
    those come together whatever cell they are in; each set is in one cell but for the shared ones.
    """
    sizes = gathered(members.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1"))
    dealt = members.join(sizes, "cluster").withColumn("chunks", chunks_of("n"))
    first = Window.partitionBy("cluster").orderBy(F.xxhash64("node"), "node")
    shared = dealt.where("chunks > 1").withColumn("place", F.row_number().over(first)).where(F.col("place") <= SHARED_SETS)
    everywhere = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("cell_a")
    shared = shared.select("node", "id", "cluster", everywhere)
    cells = dealt.select("node", "id", "cluster", chunk_in("chunks").alias("cell_a")).unionByName(shared)
    return cells.withColumn("cell_b", F.lit(0))


def remaining_cells(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Cells for the pairs that the first ones left open: those of clusters too large for one cell whose sets are
    not all connected yet. Every set outside a cluster's largest component meets every set of the cluster.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > SETS_PER_CELL)
    placed = members.join(sizes, "cluster").join(labels, "node", "left")
    placed = gathered(placed.withColumn("component", F.coalesce("component", "node")))
    parts = placed.groupBy("cluster", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("cluster").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("n"))
    largest = largest.select("cluster", "main.component", (F.col("n") - F.col("main.size")).alias("outside")).where("outside > 0")
    largest = largest.withColumnRenamed("component", "main").withColumn("outer_chunks", chunks_of("outside"))
    placed = placed.join(largest, "cluster").withColumn("chunks", chunks_of("n"))
    outer = placed.where("component <> main").withColumn("cell_b", chunk_in("outer_chunks"))
    outer = outer.withColumn("cell_a", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    every = placed.withColumn("cell_a", chunk_in("chunks"))
    every = every.withColumn("cell_b", F.explode(F.sequence(F.lit(0), F.col("outer_chunks") - 1)))
    columns = ["node", "id", "cluster", "cell_a", "cell_b"]
    return outer.select(columns).unionByName(every.select(columns))


def similar_groups(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(<id>, n_shingles, component_id)`` and the ``keep`` columns for every row of ``docs``.

    Two rows are linked when their sets of ``shingle``-word runs have at least ``percent`` per cent of their
    union in common; ``component_id`` is the smallest id reachable by links, the row's own included. Rows
    without words, and texts that only rows without an id have, are linked with nothing. Rows with equal sets are one set throughout, so copies cost no
    comparisons; repeated rows each keep their row.
    """
    kind = dict(docs.dtypes)[id_column]
    filters = filters_needed(percent / 100)
    kept = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *kept)
    texts = rows.select("id", "text")
    kept_kinds = "".join(f", {name} {of}" for name, of in rows.dtypes[2:])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = random_orders(filters)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for shingles in shingle_sets((text.as_py() for text in batch.column(1)), shingle):
                sizes.append(len(shingles))
                nodes.append(set_node(shingles) if len(shingles) else None)
                keys.append(agreement_keys(shingles, orders, percent / 100).tobytes() if len(shingles) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.binary())]
            names = ["id", "n_shingles", "node", "keys", *batch.schema.names[2:]]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[2:]], names)

    described = saved(rows.mapInArrow(describe, f"id {kind}, n_shingles long, node long, keys binary{kept_kinds}"))
    sets = described.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("keys").alias("keys"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).to_pylist()
            keys = np.frombuffer(b"".join(parts), np.int64)
            nodes = np.repeat(batch.column(0).to_numpy(), [len(part) // 8 for part in parts])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes)], ["key", "node"])

    agreeing = sets.select("node", "keys").mapInArrow(spread, "key long, node long")
    lowest = gathered(agreeing.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    edges = agreeing.withColumnRenamed("node", "a").join(lowest, "key").where("a <> b").select("a", "b").distinct()
    candidates = component_labels(edges).withColumnRenamed("component", "cluster")

    chosen = gathered(sets.select("node", "id").join(candidates, "node"))

    def compare(cell: pa.Table) -> pa.Table:
        found = {}
        described_again = shingle_sets((text.as_py() for text in cell.column("text")), shingle)
        for node, shingles in zip(cell.column("node").to_pylist(), described_again, strict=True):
            # Another row may have the same id and a different text.
            if len(shingles) and set_node(shingles) == node:
                found[node] = shingles
        if len(found) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        nodes = np.array(list(found), np.int64)
        roots = linked_roots(similar_pairs(list(found.values()), percent))
        linked = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[roots[linked]]})

    def linked(cells: DataFrame) -> DataFrame:
        with_text = texts.join(sized_for_join(cells), "id")
        return gathered(with_text.groupBy("cluster", "cell_a", "cell_b").applyInArrow(compare, "a long, b long"))

    links = linked(gathered(first_cells(chosen)))
    labels = component_labels(links)
    others = gathered(remaining_cells(chosen, labels))
    if not others.isEmpty():
        labels = component_labels(links.unionByName(linked(others)))
    smallest = sets.select("node", "id").join(labels, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    groups = gathered(labels.join(smallest, "component").select("node", "component_id"))
    alone = sets.select("node", F.col("id").alias("own"))
    copies = gathered(described.groupBy("node").agg(F.count("*").alias("n")).where("n > 1 and node is not null").select("node"))
    groups = saved(alone.join(copies, "node").join(groups, "node", "full").select("node", F.coalesce("component_id", "own").alias("component_id")))
    result = described.drop("keys").join(sized_for_join(groups), "node", "left")
    return result.select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)],
    )


def set_node(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    parts = mixed(shingles ^ np.uint64(0xA0761D6478BD642F))
    return int(np.bitwise_xor.reduce(parts) ^ np.sum(parts * np.uint64(0xE7037ED1A0B428DB)) ^ np.uint64(len(parts))) - (1 << 63)
