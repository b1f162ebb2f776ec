"""Dataset profiles: per-column counts and classes, date spans, and reports that combine the
statistics operators into one long table ``(section, column_name, metric, number, text)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col, is_floating, is_numeric, whole_days_between
from wellmetrics.operators import categories, correlation, stats
from wellmetrics.operators.common import (
    COLUMN,
    numeric_columns,
    string_columns,
    text_digest,
    timestamp_columns,
)
from wellmetrics.operators.roles import DictionaryColumn, known_as, plain

REPORT_COLUMNS = ("section", COLUMN, "metric", "number", "text")

# Topics of questions, as categories of the column dictionary.
TOPICS = {
    "chemicals": ("Chemical Volume",),
    "money": ("Financial",),
    "wells": ("General", "Well Classification"),
    "production": ("Well Performance",),
    "time": ("Time",),
}


def _present(c: Column, data_type: T.DataType) -> Column:
    """The value when present: null, and NaN in floating columns, count as missing."""
    return F.when(~F.isnan(c), c) if is_floating(data_type) else c


def filter_class(data_type: T.DataType) -> str:
    if is_numeric(data_type):
        return "numerical"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "date"
    return "categorical"


def _present_text(c: Column, data_type: T.DataType) -> Column:
    """A present value as text for exact distinct counting: NaN is missing and -0.0 counts as
    0.0, as in SQL comparisons; Java's shortest double text is unique per value. A long text is replaced by a
    digest, which is longer than any text that is left as it is."""
    if is_floating(data_type):
        c = F.when(~F.isnan(c), F.when(c == 0, F.lit(0.0)).otherwise(c))
    if isinstance(data_type, T.StringType):
        c = F.coalesce(F.concat(F.lit("#"), text_digest(c)), c)
    return c.cast("string")


def _assemble(df: DataFrame, counts: DataFrame, distinct: DataFrame, declared, name: str) -> DataFrame:
    fields = df.schema.fields
    declared = declared or {}
    rows = counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias(COLUMN),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
            F.lit(declared.get(f.name, filter_class(f.dataType))).alias("filter_class"),
        )
        for i, f in enumerate(fields)
    ])))
    # One row per column of the table on each side of the join.
    out = rows.join(F.broadcast(distinct), "_i", "left")
    return out.select(
        COLUMN,
        "data_type",
        "rows",
        "nulls",
        F.when(F.col("rows") > 0, 100.0 * F.col("nulls") / F.col("rows")).alias("null_pct"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias(name),
        "filter_class",
    )


def _null_counts(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_present(col(f.name), f.dataType)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )


def profile_columns(df: DataFrame, dictionary: Mapping[str, str] | None = None) -> DataFrame:
    """Per column: Spark type name, rows, nulls (NaN counts as null), null percentage, exact
    distinct count of present values, and filter class. ``dictionary`` maps column names to a
    declared class, which beats the class inferred from the type.

    Distinct values are counted on a stacked ``(column, value)`` form: each partition drops its
    repeats before the shuffle, and one small count per column follows.
    """
    fields = df.schema.fields
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), _present_text(col(f.name), f.dataType).alias("_v")) for i, f in enumerate(fields)
    ])))
    distinct = stacked.where(F.col("_v").isNotNull()).distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("_d"))
    return _assemble(df, _null_counts(df), distinct, dictionary, "distinct_count")


def _sketch_input(c: Column, data_type: T.DataType) -> Column:
    """The value in a form the HLL sketch accepts: integers and text as they are, anything else
    as its unique text (NaN missing, -0.0 as 0.0)."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType, T.BinaryType)):
        return c
    return _present_text(c, data_type)


def approx_profile_columns(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Like ``profile_columns`` with HyperLogLog sketch estimates of the distinct counts: each
    column's sketch has ``2 ** lg_config_k`` buckets (relative error about
    ``1.04 / sqrt(2 ** lg_config_k)``, 0.8% by default), is built per partition and merged,
    so memory stays constant however large the table."""
    fields = df.schema.fields
    sketches = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(col(f.name), f.dataType), lg_config_k)).alias(f"_a{i}")
        for i, f in enumerate(fields)
    ])
    distinct = sketches.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(f"_a{i}").alias("_d")) for i in range(len(fields))
    ])))
    out = _assemble(df, _null_counts(df), distinct, None, "distinct_approx")
    return out.select(COLUMN, "rows", "nulls", "null_pct", "distinct_approx")


def profile_dates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Earliest, latest and whole-day span of each date column."""
    cols = list(cols) if cols is not None else timestamp_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(col(c)).alias(f"_lo{i}"), F.max(col(c)).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias(COLUMN),
            F.col(f"_lo{i}").alias("earliest"),
            F.col(f"_hi{i}").alias("latest"),
            whole_days_between(F.col(f"_lo{i}"), F.col(f"_hi{i}")).alias("span_days"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _report(section: str, df: DataFrame, column: Column, numbers: Mapping[str, Column],
            texts: Mapping[str, Column] | None = None) -> DataFrame:
    """Long report rows from a DataFrame: one row per input row and metric."""
    entries = [
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
        for m, v in numbers.items()
    ] + [
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("double").alias("number"), v.cast("string").alias("text"))
        for m, v in (texts or {}).items()
    ]
    return df.select(F.lit(section).alias("section"), column.alias(COLUMN), F.inline(F.array(*entries)))


def _numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    d = stats.describe(df, cols)
    return _report("numeric_summary", d, F.col(COLUMN), {
        "count": F.col("count"), "min": F.col("min"), "max": F.col("max"), "mean": F.col("mean"),
        "median": F.col("median"), "std": F.col("std"),
    })


def _top_values(top: DataFrame, number: str, section: str = "top_values") -> DataFrame:
    """One row per value: metric ``top_1`` and on, the value as text and its ``number``."""
    metric = F.concat(F.lit("top_"), F.col("rank").cast("string"))
    return top.select(
        F.lit(section).alias("section"), COLUMN, metric.alias("metric"),
        F.col(number).cast("double").alias("number"), F.col("value").alias("text"),
    )


def profile_dataset(
    df: DataFrame, dictionary: Mapping[str, str] | None = None, ids: Sequence[str] = ()
) -> DataFrame:
    """One report of the whole table: column profile, date spans, the five strongest
    correlations, summaries of every numeric column and the top five values of every text column
    that has between 1 and 99 distinct values. ``ids`` are profiled as columns only."""
    prof = profile_columns(df, dictionary)
    parts = [
        _report("columns", prof, F.col(COLUMN),
                {"rows": F.col("rows"), "nulls": F.col("nulls"), "null_pct": F.col("null_pct"),
                 "distinct_count": F.col("distinct_count")},
                {"data_type": F.col("data_type"), "filter_class": F.col("filter_class")}),
    ]
    if timestamp_columns(df):
        dates = profile_dates(df)
        parts.append(_report("dates", dates, F.col(COLUMN), {"span_days": F.col("span_days")},
                             {"earliest": F.col("earliest"), "latest": F.col("latest")}))
    nums = [c for c in numeric_columns(df) if c not in ids]
    if len(nums) >= 2:
        top = correlation.top_correlations(df, nums, 5)
        parts.append(_report("top_correlations", top, F.concat_ws(" ~ ", "column_x", "column_y"),
                             {"r": F.col("r"), "rank": F.col("rank")}))
    if nums:
        parts.append(_numeric_summary(df, nums))
    texts = [c for c in string_columns(df) if c not in ids]
    if texts:
        # Keep the text columns with 1-99 distinct values, decided from the profile on executors.
        distinct = prof.select(COLUMN, "distinct_count")
        tops = _top_values(categories.top_categories(df, texts, 5), "count").join(
            distinct.where(F.col("distinct_count").between(1, 99)).select(COLUMN), COLUMN, "left_semi"
        )
        parts.append(tops)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mentioned_columns(df: DataFrame, question: str) -> list[str]:
    """Columns whose names occur in the question, ignoring case and treating ``_`` as a blank."""
    q = question.lower()
    found = []
    for c in df.columns:
        name = c.lower()
        if name in q or name.replace("_", " ") in q:
            found.append(c)
    return found


# Words by which a question asks how columns go together, and for figures by group, without accents.
CORRELATION_WORDS = ("correlacion", "relacion", "correlation")
GROUP_WORDS = ("agrupar", "grupo", "groupby", "group by")


def asks_for(question: str, words: Sequence[str]) -> bool:
    """Whether one of the words occurs in the question, whatever its case and accents."""
    return any(word in plain(question) for word in words)


def profile_mentions(df: DataFrame, question: str) -> DataFrame:
    """Profile the columns a question names: numeric ones get a summary and null share, text
    ones their top ten values and distinct count, dates their span. A question that asks for
    correlations also gets those of its numeric columns, as absolute values; one that asks for groups gets
    an overview of the first two numeric columns by the first text column it names."""
    cols = mentioned_columns(df, question)
    if not cols:
        raise ValueError("the question names no column of the table")
    kinds = {f.name: f.dataType for f in df.schema.fields}
    nums = [c for c in cols if is_numeric(kinds[c])]
    texts = [c for c in cols if isinstance(kinds[c], T.StringType)]
    dates = [c for c in cols if isinstance(kinds[c], (T.TimestampType, T.TimestampNTZType, T.DateType))]
    parts = []
    if nums:
        parts.append(_numeric_summary(df, nums))
        prof = profile_columns(df.select(*[col(c) for c in nums]))
        parts.append(_report("nulls", prof, F.col(COLUMN), {"null_pct": F.col("null_pct")}))
    if texts:
        parts.append(_top_values(categories.top_categories(df, texts, 10), "count"))
        prof = profile_columns(df.select(*[col(c) for c in texts]))
        parts.append(_report("distinct", prof, F.col(COLUMN), {"distinct_count": F.col("distinct_count")}))
    if dates:
        d = profile_dates(df, dates)
        parts.append(_report("dates", d, F.col(COLUMN), {"span_days": F.col("span_days")},
                             {"earliest": F.col("earliest"), "latest": F.col("latest")}))
    if len(nums) >= 2 and asks_for(question, CORRELATION_WORDS):
        m = correlation.correlation_matrix(df, nums, fill=None, absolute=True)
        parts.append(_report("correlations", m, F.concat_ws(" ~ ", "column_x", "column_y"), {"abs_r": F.col("r")}))
    if texts and nums and asks_for(question, GROUP_WORDS):
        g = stats.group_overview(df, texts[0], nums[:2], 10)
        numbers = {c: F.col(c) for c in g.columns if c != texts[0]}
        parts.append(_report("group_overview", g, F.col(texts[0]).cast("string"), numbers))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_columns(
    df: DataFrame, question: str, dictionary: Sequence[DictionaryColumn], limit: int = 3
) -> list[str]:
    """Columns chosen by the topics a question touches.

    A topic is touched when a word of four letters or more from its categories, column names or aliases
    begins a word of the question; the aliases make this work in each language they are written in. The topics
    take turns, each giving the columns that the question comes closest to naming first.
    """
    asked = plain(question).split()

    def matches(texts: Sequence[str | None]) -> int:
        words = {w for t in texts if t for w in plain(t).split() if len(w) >= 4}
        return sum(any(a.startswith(w) for a in asked) for w in words)

    queues = []
    for categories_of_topic in TOPICS.values():
        entries = [e for e in dictionary if e.category in categories_of_topic and known_as(df, e)]
        scores = {e.name: matches([e.name, *e.aliases]) for e in entries}
        if any(scores.values()) or (entries and matches(categories_of_topic)):
            queues.append([known_as(df, e) for e in sorted(entries, key=lambda e: -scores[e.name])])
    turns = [column for turn in zip_longest(*queues) for column in turn if column]
    return turns[:limit]


def profile_topic(
    df: DataFrame, question: str, dictionary: Sequence[DictionaryColumn], limit: int = 3
) -> DataFrame:
    """Answer a question through its topics: for each of the first ``limit`` chosen columns,
    mean, min, max and median when numeric, else the top five values as a share of all rows."""
    cols = topic_columns(df, question, dictionary, limit)
    if not cols:
        raise ValueError("the question touches none of the topics")
    kinds = {f.name: f.dataType for f in df.schema.fields}
    nums = [c for c in cols if is_numeric(kinds[c])]
    others = [c for c in cols if c not in nums]
    parts = []
    if nums:
        d = stats.describe(df, nums)
        parts.append(_report("topic_numeric", d, F.col(COLUMN), {
            "mean": F.col("mean"), "min": F.col("min"), "max": F.col("max"), "median": F.col("median")}))
    if others:
        top = categories.grouped_top_categories(df, others, (), 5)
        parts.append(_top_values(top, "pct", "topic_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


