"""Readings that stand out from what the same well showed before."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmetrics.functions import col
from wellmetrics.operators.common import clean_value, require_columns

# The functions below run inside Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Values this close to a fence are not reported, as quartiles carry rounding errors.
TOLERANCE = 1e-6
#: Spans of days that one task judges at a time. The span before them is read again, so few mean more copied rows.
STRETCH = 4


class _Ranges(BaseIndexer):
    """Rolling windows with a first and last row of their own each."""

    def get_window_bounds(self, num_values=0, min_periods=None, center=None, closed=None, step=None):
        return self.first, self.after


def past_fences(days: np.ndarray, values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each value, sorted by day: how many values the ``span`` days before its own hold, and their 1.5-IQR fences."""
    first = np.searchsorted(days, days - span, "left").astype(np.int64)
    after = np.searchsorted(days, days, "left").astype(np.int64)
    past = pd.Series(values).rolling(_Ranges(first=first, after=after), min_periods=1)
    q1, q3 = past.quantile(0.25).to_numpy(), past.quantile(0.75).to_numpy()
    return after - first, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def group_numbers(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The number of each row's well and stretch, from 0, for rows in which these lie together."""
    new = np.zeros(rows.num_rows, bool)
    for name in ("well", "stretch"):
        column = rows[name]
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        # Codes, so that a missing well is one of its own.
        codes = column.dictionary_encode("encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(new)


def outside_own_past(
    readings: DataFrame,
    measures: Sequence[str],
    key: str = "reading_id",
    well: str = "well_id",
    date: str = "reading_date",
    span: int = 365,
    least: int = 10,
) -> DataFrame:
    """One row per reading and measure whose value lies outside the fences of its well's previous ``span`` days.

    Returns ``(key, measure, well, date, value, earlier, lower, upper)``; ``earlier`` is the number of values behind the
    fences. With fewer than ``least``, nothing is judged. Missing and non-finite values are skipped, and readings
    without a date too. Readings of the same or a later day have no influence.

    Wells are worked on in stretches of ``STRETCH`` spans, each with the span before it, so that a long history is
    shared out among tasks. A task judges many wells in one go, as most have few readings.
    """
    require_columns(readings, [key, well, date, *measures])
    day = F.datediff(F.to_date(col(date)), F.lit("1970-01-01").cast("date"))
    rows = readings.where(col(date).isNotNull()).select(
        col(key).alias("key"), col(well).alias("well"), col(date).alias("date"), day.alias("day"),
        *[clean_value(readings, m).alias(f"m{i}") for i, m in enumerate(measures)],
    )
    own, last_used = (F.floor((F.col("day") + later) / (STRETCH * span)) for later in (0, span))
    rows = rows.select("*", own.alias("own"), F.explode(F.array_distinct(F.array(own, last_used))).alias("stretch"))
    rows = rows.repartition("well", "stretch").sortWithinPartitions("well", "stretch", "day")
    names = list(measures)

    def judge(table: pa.Table, groups: np.ndarray) -> pa.Table:
        days, judged = table["day"].to_numpy().astype(np.int64), table["own"].to_numpy() == table["stretch"].to_numpy()
        # Days go on from one group to the next with a gap that no span reaches across.
        days += groups * (np.ptp(days) + span + 1)
        found = []
        for i, name in enumerate(names):
            values = table[f"m{i}"].to_numpy().astype(float)
            there = np.flatnonzero(~np.isnan(values))
            values = values[there]
            earlier, lower, upper = past_fences(days[there], values, span)
            out = judged[there] & (earlier >= least) & ((values < lower - TOLERANCE) | (values > upper + TOLERANCE))
            rows = table.select(["key", "well", "date"]).take(there[out])
            columns = {"measure": pa.array([name] * rows.num_rows, pa.string()), "value": values[out], "earlier": earlier[out],
                       "lower": lower[out], "upper": upper[out]}
            for column, content in columns.items():
                rows = rows.append_column(column, pa.array(content))
            found.append(rows)
        return pa.concat_tables(found).select(["key", "measure", "well", "date", "value", "earlier", "lower", "upper"])

    def judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Many wells at a time; the last group of a batch waits for the next one, which may go on with it."""
        held = []
        for batch in batches:
            groups = group_numbers(batch)
            if not len(groups):
                continue
            last = int(np.searchsorted(groups, groups[-1]))
            held.append(batch.slice(0, last))
            if last:
                whole = pa.Table.from_batches(held)
                yield from judge(whole, group_numbers(whole)).to_batches()
                held = []
            held.append(batch.slice(last))
        if held:
            whole = pa.Table.from_batches(held)
            yield from judge(whole, group_numbers(whole)).to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"key {kinds['key']}, measure string, well {kinds['well']}, date {kinds['date']}, value double, earlier long, lower double, upper double"
    return rows.mapInArrow(judge_all, schema).withColumnsRenamed({"key": key, "well": well, "date": date})
