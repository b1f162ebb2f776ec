"""Byte passages that occur more than once in a corpus, found by prefix-free parsing.

A rolling hash marks trigger positions, and every text is parsed into phrases: the runs of start positions whose
first trigger is the same. Where a trigger stands depends on the bytes around it alone, so copies of a passage
are parsed alike wherever they occur. Most of a corpus is then settled per phrase: one whose bytes after the
trigger occur once starts no repeat, and one that occurs again with all bytes its starts reach is repeated
throughout. What remains is the dictionary of distinct phrases that agree after the trigger and differ further
out, at the edges of copied passages. Their suffixes, continued by the text that follows in the parse, are
sorted, and neighbours that agree over the full length are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmetrics.llm.components import comparison_cells, sized_for_join
from wellmetrics.llm.hashing import LONGEST, RangeHash
from wellmetrics.sources.storage import saved

#: Bytes that must occur again for a passage to count as repeated.
LENGTH = 200
#: Distinct phrases with the same core whose suffixes are sorted together.
PHRASES_PER_CELL = 20_000
#: Ranges sent to every task instead of shuffling the texts to them; about 40 bytes each.
RANGES_TO_SEND = 1_000_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint32(LONGEST - 1)
_PLACES = np.arange(LONGEST, dtype=np.uint32)


def _reach(length: int) -> int:
    """How far after a start its trigger may stand: the largest power of two that leaves enough of the passage."""
    return 1 << ((length * 2 // 3).bit_length() - 1)


def parse_phrases(pieces: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Phrases of several pieces of text: piece, first start, number of starts, hashes of core and extent.

    The core is what every passage of ``length`` bytes with this trigger contains; the extent is all that the
    phrase's passages cover. Pieces are parsed in one go for speed, with ``LONGEST`` bytes at most together;
    no phrase spans two of them. Each has at least ``length`` bytes.
    """
    reach = _reach(length)
    data = np.concatenate(pieces)
    sizes = np.array([len(p) for p in pieces])
    after = np.cumsum(sizes)
    begin = after - sizes
    # Each position's next eight bytes as one number; its hash in the high bits, the position in the low ones.
    grams = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    least = (grams * _SPREAD >> np.uint64(32)).astype(np.uint32)
    least &= ~_POSITION
    least |= _PLACES[: len(least)]
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.unique(np.concatenate([change, begin, after - length + 1]))
    ends = np.append(starts[1:], len(data))
    piece = np.searchsorted(begin, starts, side="right") - 1
    whole = starts + length <= after[piece]
    piece, starts, ends = piece[whole], starts[whole], ends[whole]
    at = (least[starts] & _POSITION).astype(np.int64)
    hashes = RangeHash(data)
    core = hashes.ranges(at, at + length - reach + 1)
    return piece, starts - begin[piece], ends - starts, core, hashes.ranges(starts, ends - 1 + length)


def _phrase_table(texts: DataFrame, length: int) -> DataFrame:
    """``(text_key, start, starts, core, extent)`` for every phrase of ``texts(text_key, text)``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for key, text in zip(*batch.columns, strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for low in range(0, len(data) - length + 1, LONGEST - length + 1):
                    piece = data[low : low + LONGEST]
                    if size + len(piece) > LONGEST:
                        yield phrases(held)
                        held, size = [], 0
                    held.append((key.as_py(), low, piece))
                    size += len(piece)
            if held:
                yield phrases(held)

    def phrases(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        piece, start, starts, core, extent = parse_phrases([h[2] for h in held], length)
        keys, lows = np.array([h[0] for h in held], np.int64), np.array([h[1] for h in held], np.int64)
        columns = [keys[piece], start + lows[piece], starts.astype(np.int32), core.view(np.int64), extent.view(np.int64)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], ["text_key", "start", "starts", "core", "extent"]
        )

    return texts.mapInArrow(parse, "text_key long, start long, starts int, core long, extent long")


def _edge_repeats(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``(text_key, first, after)``: the start ranges of repeats among phrases that differ at their edges.

    ``edges(text_key, start, starts, core, times)`` names one occurrence of each distinct phrase.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_key", "start", "starts", "core", "times", "cell_a", "cell_b"]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
        for batch in batches:
            for key, phrases, text in zip(*batch.columns, strict=True):
                data, rows = text.as_buffer(), phrases.as_py()
                columns = [[key.as_py()] * len(rows), *([r[n] for r in rows] for n in names[1:])]
                columns.append([data[r["start"] : r["start"] + r["starts"] - 1 + length].to_pybytes() for r in rows])
                arrays = [pa.array(v, k) for v, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [*names, "bytes"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come cell by cell; small cells are sorted together for speed, and no cell is split."""
        held, cell, number = [], None, 0
        for batch in batches:
            columns = (batch.column(c) for c in ("core", "cell_a", "cell_b", "text_key", "start", "times", "bytes"))
            for core, a, b, key, start, n, part in zip(*columns, strict=True):
                place = core.as_py(), a.as_py(), b.as_py()
                if place != cell:
                    if len(held) >= PHRASES_PER_CELL:
                        yield repeats(held)
                        held = []
                    cell, number = place, number + 1
                suffixes = RangeHash(np.frombuffer(part.as_buffer(), np.uint8)).windows(length)
                held.append((number, key.as_py(), start.as_py(), n.as_py(), suffixes))
        if held:
            yield repeats(held)

    def repeats(held: list[tuple[int, int, int, int, np.ndarray]]) -> pa.RecordBatch:
        cells, keys, firsts, times, hashes = zip(*held, strict=True)
        sizes = np.array([len(h) for h in hashes])
        suffixes, owner = np.concatenate(hashes), np.repeat(np.arange(len(keys)), sizes)
        # A phrase may be in several cells and must not meet itself. The sort is stable, so equal suffixes of one cell
        # are neighbours.
        order = np.argsort(suffixes, kind="stable")
        cell = np.array(cells)[owner[order]]
        same = (suffixes[order][1:] == suffixes[order][:-1]) & (cell[1:] == cell[:-1])
        repeated = np.zeros(len(suffixes), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        # Phrases that occur several times in full are settled already; here they only bear witness.
        repeated &= np.array(times)[owner] == 1
        offset = np.arange(len(suffixes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        new_owner = np.flatnonzero(np.diff(owner)) + 1
        cut = new_owner[repeated[new_owner] & repeated[new_owner - 1]]
        begin = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
        end = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
        who = owner[begin]
        first = np.array(firsts)[who] + offset[begin]
        columns = [np.array(keys, np.int64)[who], first, first + end - begin]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "first", "after"])

    # Headers start at the same place in all their texts, so the start alone would not divide them.
    cells = comparison_cells(edges, "core", F.struct("text_key", "start"), PHRASES_PER_CELL)
    phrase = F.struct("start", "starts", "core", "times", "cell_a", "cell_b")
    listed = saved(cells.groupBy("text_key").agg(F.collect_list(phrase).alias("phrases")))
    keys = sized_for_join(listed.select("text_key"))
    one_text = texts.join(keys, "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
    with_bytes = listed.join(one_text, "text_key").mapInArrow(
        contexts,
        "text_key long, start long, starts int, core long, times int, cell_a int, cell_b int, bytes binary",
    )
    cell = ["core", "cell_a", "cell_b"]
    together = with_bytes.repartition(*cell).sortWithinPartitions(*cell)
    return together.mapInArrow(sort_suffixes, "text_key long, first long, after long")


def repeated_passages(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``(text_key, spans)``: for each distinct text with repeats, the sorted disjoint byte ranges to remove.

    A byte is in a span if a string of ``length`` bytes that covers it starts at another place of the corpus
    too, in the same row's text or another's. ``text_key`` is ``xxhash64`` of the text.
    """
    texts = docs.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    texts = texts.where(F.octet_length("text") >= length)
    phrases = _phrase_table(texts, length)
    cores = saved(phrases.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    shared = saved(phrases.join(cores, "core"))

    occurrence = F.min(F.struct("text_key", "start", "starts")).alias("at")
    distinct = saved(shared.groupBy("core", "extent").agg(F.count("*").cast("int").alias("times"), occurrence))
    whole = shared.join(distinct.where("times > 1").select("core", "extent"), ["core", "extent"])
    whole = whole.select("text_key", F.col("start").alias("first"), (F.col("start") + F.col("starts")).alias("after"))
    differing = saved(distinct.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    edges = saved(distinct.join(differing, "core").select("at.*", "core", "times"))

    found = whole.distinct().unionByName(_edge_repeats(texts, edges, length))
    ranges = found.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("first", "after"))).alias("starts"))

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts in batch.column(1):
                merged: list[list[int]] = []
                for r in starts.as_py():
                    if merged and r["first"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r["after"] - 1 + length)
                    else:
                        merged.append([r["first"], r["after"] - 1 + length])
                spans.append([{"first": a, "after": b} for a, b in merged])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["text_key", "spans"])

    return ranges.mapInArrow(covered, "text_key long, spans array<struct<first: long, after: long>>")


def remove_repeats(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` without its repeated passages, all columns kept.

    Adds ``n_bytes`` (UTF-8 bytes of the text as given), ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes,
    joined). A null text counts as empty. Nothing is removed from texts shorter than ``length``. Every copy of
    a repeated passage goes, the first included.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    spans = saved(repeated_passages(docs, text_column, length))
    few = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(text_column).alias("text_key"))
    joined = rows.join(F.broadcast(spans) if few <= RANGES_TO_SEND else spans, "text_key", "left")
    text = F.encode(F.coalesce(F.col("row")[text_column], F.lit("")), "UTF-8")
    size = F.octet_length(text).cast("long")
    spans = F.coalesce("spans", F.array().cast("array<struct<first: long, after: long>>"))
    # What stands before each span and after the last.
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s.after))
    ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(size))
    gaps = F.zip_with(begins, ends, lambda b, e: F.struct((b + 1).cast("int").alias("at"), (e - b).cast("int").alias("length")))
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s.after - s["first"])

    def without_spans(whole: Column) -> Column:
        # Only texts can be joined in one go, so the bytes are written as hex for that.
        return F.unhex(F.array_join(F.transform(gaps, lambda g: F.hex(F.substring(whole, g["at"], g["length"]))), ""))

    # As the element of an array, the text is encoded once and not for every gap.
    kept = F.when(F.size(spans) == 0, text).otherwise(F.transform(F.array(text), without_spans)[0])
    found = joined.select(
        "row",
        size.alias("n_bytes"),
        removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        kept.alias("kept"),
    )
    return found.select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
