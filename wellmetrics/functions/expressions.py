"""Column-level building blocks.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own functions, so they run
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text date layouts accepted for typed-in dates, tried in this order; a pattern must match the
# whole (trimmed) text and give a real calendar date.
DATE_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy", "yyyy.MM.dd")

# Digit shapes of the layouts above, checked before parsing so junk text never reaches the
# (much slower) date parser.
_PATTERN_SHAPES = {
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyy.MM.dd": r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$",
}

_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def quote(name: str) -> str:
    """Backtick-quote a column name so headers such as ``ACID. [m3]`` resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for any header text."""
    return F.col(quote(name))


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def finite(c: Column) -> Column:
    """``c`` when it is a finite number, else null. NaN and both infinities count as missing."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(math.inf)), c)


def finite_or_null(c: Column, data_type: T.DataType) -> Column:
    """``finite`` for floating columns; other numeric columns cannot hold NaN and pass as they are."""
    return finite(c) if is_floating(data_type) else c


def rint_round(c: Column, digits: int) -> Column:
    """Round half to even on the scaled binary value, as NumPy rounds (0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def month_label(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def parse_date_text(c: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Parse typed-in date text to ``timestamp_ntz``: first whole-text match wins, else null."""
    trimmed = F.trim(c)
    parsed = []
    for p in patterns:
        value = F.try_to_timestamp(trimmed, F.lit(p)).cast(T.TimestampNTZType())
        shape = _PATTERN_SHAPES.get(p)
        parsed.append(F.when(trimmed.rlike(shape), value) if shape else value)
    return F.coalesce(*parsed)


def parse_decimal_text(c: Column) -> Column:
    """Read text as a decimal number with a point separator; a decimal comma or junk gives null."""
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast(T.DoubleType()))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (23:00 to 00:00 next day is 0)."""
    return F.timestamp_diff("DAY", start, end)


def period_end(ts: Column, grain: Column | str) -> Column:
    """Label of the calendar bucket holding ``ts``: the day, the Sunday ending its Monday-to-Sunday
    week, the month's last day, or 31 December, for grain daily, weekly, monthly or yearly."""
    grain = F.lit(grain) if isinstance(grain, str) else grain
    day = F.to_date(ts)
    return (
        F.when(grain == "daily", day)
        .when(grain == "weekly", F.next_day(F.date_sub(day, 1), "SUN"))
        .when(grain == "monthly", F.last_day(day))
        .when(grain == "yearly", F.make_date(F.year(day), F.lit(12), F.lit(31)))
    )


def grain_for_span(span_days: Column) -> Column:
    """Bucket size for a time span in whole days: up to 30 daily, 180 weekly, 730 monthly."""
    return (
        F.when(span_days <= 30, "daily")
        .when(span_days <= 180, "weekly")
        .when(span_days <= 730, "monthly")
        .otherwise("yearly")
    )


def student_t_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson ``r`` on ``n`` points under the Student-t test with n - 2
    degrees of freedom, by the finite series of Abramowitz and Stegun 26.7.3-4.

    With nu = n - 2, a = |r|, c = 1 - r^2, o = nu mod 2: t0 = 1, tk = t(k-1)*c*(2k-1+o)/(2k+o),
    S = sum of tk for k = 0 .. nu div 2 - 1. p = 1 - a*S for even nu and
    p = 1 - (2/pi)*(asin a + a*sqrt(c)*S) for odd nu. |r| = 1 gives 0.
    """
    nu = (n - 2).cast("int")
    a = F.least(F.abs(r), F.lit(1.0))
    c = F.greatest(F.lit(1.0) - a * a, F.lit(0.0))
    o = nu % 2
    terms = F.greatest(F.floor(nu / 2).cast("int"), F.lit(0))
    # Running (term, sum) over k = 1 .. terms - 1, starting from t0 = 1, S = 1.
    series = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms - 1, F.lit(1))),
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, k: F.when(
            k <= terms - 1,
            F.struct(
                (acc["t"] * c * (2 * k - 1 + o) / (2 * k + o)).alias("t"),
                (acc["s"] + acc["t"] * c * (2 * k - 1 + o) / (2 * k + o)).alias("s"),
            ),
        ).otherwise(acc),
    )
    s = F.when(terms > 0, series["s"]).otherwise(F.lit(0.0))
    even = F.lit(1.0) - a * s
    odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(a) + a * F.sqrt(c) * s)
    p = F.when(o == 0, even).otherwise(odd)
    return F.when(nu >= 1, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
