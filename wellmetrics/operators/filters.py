"""Filters: exact value, closed numeric range, inclusive date range, and their conjunction.

A filter request always applies to the table it is given, so a new request replaces an earlier
one rather than narrowing it. All conditions compare typed columns with typed literals, so the
predicates reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col, finite, is_floating, parse_date_text


@dataclass(frozen=True)
class FilterSpec:
    """A combined filter request: exact values, numeric ``[low, high]`` pairs and date
    ``[start, end]`` pairs, keyed by column name."""

    categorical: Mapping[str, object] = field(default_factory=dict)
    numerical: Mapping[str, Sequence[float]] = field(default_factory=dict)
    date: Mapping[str, Sequence[str]] = field(default_factory=dict)


def _bound(value) -> dt.datetime:
    """A date bound as a timestamp; a date-only text means midnight of that day."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date bound: {value!r}")


def _timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal; built from text so no time zone is involved."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def equals_condition(df: DataFrame, name: str, value) -> Column:
    """Exact, case-sensitive equality; nulls never match."""
    return col(name) == F.lit(value)


def range_condition(df: DataFrame, name: str, low: float, high: float) -> Column:
    """``low <= value <= high``; null, NaN and infinities never match.

    The column is compared as it is, so the bounds reach the Parquet scan. Spark orders NaN above every
    number, which a finite upper bound excludes like the infinities.
    """
    c = col(name)
    inside = c.between(F.lit(low), F.lit(high)) & c.isNotNull()
    if is_floating(df.schema[name].dataType) and not all(math.isfinite(end) for end in (low, high)):
        inside = inside & finite(c).isNotNull()
    return inside


def date_condition(df: DataFrame, name: str, start, end) -> Column:
    """Inclusive timestamp range; text columns are parsed first, and an unparsable value fails."""
    c = col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        c = parse_date_text(c)
    elif isinstance(df.schema[name].dataType, T.DateType):
        c = c.cast(T.TimestampNTZType())
    lo = _timestamp_literal(_bound(start))
    hi = _timestamp_literal(_bound(end))
    return c.between(lo, hi) & c.isNotNull()


def filter_condition(df: DataFrame, spec: FilterSpec) -> Column:
    """The conjunction of a request's conditions. Conditions on absent columns, and ranges that
    do not have exactly two ends, are skipped."""
    conds: list[Column] = []
    for name, value in spec.categorical.items():
        if name in df.columns:
            conds.append(equals_condition(df, name, value))
    for name, pair in spec.numerical.items():
        if name in df.columns and pair is not None and len(pair) == 2:
            conds.append(range_condition(df, name, pair[0], pair[1]))
    for name, pair in spec.date.items():
        if name in df.columns and pair is not None and len(pair) == 2:
            conds.append(date_condition(df, name, pair[0], pair[1]))
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.where(filter_condition(df, FilterSpec(categorical=values)))


def filter_range(df: DataFrame, ranges: Mapping[str, Sequence[float]]) -> DataFrame:
    return df.where(filter_condition(df, FilterSpec(numerical=ranges)))


def filter_dates(df: DataFrame, ranges: Mapping[str, Sequence[str]]) -> DataFrame:
    """Inclusive date range per column. Text columns come back parsed to timestamps."""
    out = df.where(filter_condition(df, FilterSpec(date=ranges)))
    text = {n: parse_date_text(col(n)) for n in ranges
            if n in df.columns and isinstance(df.schema[n].dataType, T.StringType)}
    return out.withColumns(text) if text else out


def apply_filters(df: DataFrame, spec: FilterSpec) -> DataFrame:
    """Rows passing every applicable condition of the request, all columns unchanged."""
    return df.where(filter_condition(df, spec))


def filter_report(df: DataFrame, spec: FilterSpec) -> DataFrame:
    """One row: ``rows_before`` and ``rows_after`` of a request, in one pass."""
    cond = filter_condition(df, spec)
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.coalesce(cond, F.lit(False))).alias("rows_after"),
    )
