"""Benchmark passages in training documents, found with DataFrame expressions only.

Every benchmark item is cut into windows of consecutive words. Each window is looked up by its rarest word: a
document's words are tested against the set of these seed words, and only around the words that are in it are
whole windows compared. All arithmetic on words stays inside the row; what is shuffled is one small row per
document and hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from wellmetrics.sources.storage import saved


WINDOW = 13
#: Seed words up to this number are tested as a set inside the scan; with more, each word is looked up by a join.
SEEDS_IN_SCAN = 200_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, as written; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), lambda w: w != "")


def folded(text: Column) -> Column:
    """A-Z lower-cased, all else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, size: int) -> DataFrame:
    """``(seed, offset, length, window, items)``: each distinct window with the items that hold it.

    The seed is the window's word that occurs in the fewest windows; ``offset`` is its place in the window.
    """
    items = benchmark.select(F.col(item_column).alias("item"), words(folded(F.col(text_column))).alias("w"))
    last = F.greatest(F.size("w") - size, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, size))
    windows = items.where(F.size("w") > 0).select("item", F.explode(cut).alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    spread = windows.select("window", "items", F.posexplode("window").alias("offset", "seed"))
    rarity = spread.groupBy("seed").agg(F.count("*").alias("uses"))
    best = F.min(F.struct("uses", -F.length("seed"), "seed", "offset")).alias("best")
    chosen = spread.join(rarity, "seed").groupBy("window").agg(best, F.first("items").alias("items"))
    return chosen.select("best.seed", "best.offset", F.size("window").alias("length"), "window", "items")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    size: int = WINDOW,
) -> DataFrame:
    """For every row of ``docs`` its ``keep`` columns and what its text shares with the benchmark.

    Adds ``n_words``; ``hits``, the sorted word ranges ``(first, after)`` where benchmark windows stand;
    ``n_hit``, the words inside them; and ``items``, the sorted ids of the items whose windows occur. An item
    of fewer than ``size`` words is one window; one without words is ignored. A null text has no words.
    Repeated rows each give a row.
    """
    windows = saved(benchmark_windows(benchmark, item_column, item_text_column, size))
    seeds = [r[0] for r in windows.select(F.xxhash64(F.lower("seed"))).distinct().limit(SEEDS_IN_SCAN + 1).collect()]
    in_seeds = "true" if len(seeds) > SEEDS_IN_SCAN else f"xxhash64(lower(x)) in ({', '.join(map(str, seeds)) or 'null'})"
    around = f"slice(w, greatest(i - {size - 1}, 0) + 1, {2 * size - 1})"
    near = f"transform(w, (x, i) -> case when {in_seeds} then named_struct('at', i, 'seed', x, 'near', {around}) end)"

    texts = docs.select(*[F.col(f"`{c}`") for c in keep], words(F.col(text_column)).alias("w"))
    found = texts.select(
        F.monotonically_increasing_id().alias("row_key"),
        F.struct(*[F.col(f"`{c}`") for c in keep], F.size("w").alias("n_words")).alias("row"),
        F.filter(F.expr(near), lambda x: x.isNotNull()).alias("places"),
    )
    # The empty place keeps rows without any hit.
    found = found.select("row_key", "row", F.explode(F.array_append("places", F.lit(None))).alias("place"))
    found = found.select("row_key", "row", "place.at", "place.near", folded(F.col("place.seed")).alias("seed"))
    found = found.join(windows, "seed", "left")

    first = F.col("at") - F.col("offset")
    in_near = first - F.greatest(F.col("at") - (size - 1), F.lit(0)) + 1
    there = F.transform(F.slice("near", F.greatest(in_near, F.lit(1)), F.col("length")), folded)
    same = (first >= 0) & (there == F.col("window"))
    hit = F.when(same, F.struct(first.alias("first"), (first + F.col("length")).alias("after")))
    # Grouping keeps its input in memory, so words around places that turn out to be no hits must not get there.
    found = found.select("row_key", "row", "at", hit.alias("hit"), "items").where("at is null or hit is not null")
    per_row = found.groupBy("row_key").agg(
        F.first("row").alias("row"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, h: F.struct(
            (done.words + F.greatest(h.after - F.greatest(h["first"], done.reach), F.lit(0))).alias("words"),
            F.greatest(done.reach, h.after).alias("reach"),
        ),
        lambda done: done.words,
    )
    return per_row.select("row.*", "hits", covered.alias("n_hit"), "items")
