"""Helpers shared by the operators: column lookup, the long form, exact quantiles and ranks
that stay distributed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col, finite_or_null, is_numeric
from wellmetrics.sources.storage import saved

COLUMN = "column_name"
VALUE = "value"
HEAD = 64
_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def require_columns(df: DataFrame, names: Iterable[str], role: str = "column") -> list[str]:
    """Return ``names`` as a list, raising a clear error for any the DataFrame lacks."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing {role}: {', '.join(missing)}")
    return names


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def timestamp_columns(df: DataFrame) -> list[str]:
    kinds = (T.TimestampType, T.TimestampNTZType, T.DateType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def clean_value(df: DataFrame, name: str) -> Column:
    """The column as a double with NaN and infinities turned into nulls."""
    return finite_or_null(col(name), field_type(df, name)).cast("double")


def long_form(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Stack ``cols`` into ``(*by, *extra, column_name, value)`` rows with finite double values.

    Each input row yields one row per column, nulls included, so per-column null counts and row
    counts stay available after the stack.
    """
    require_columns(df, list(cols) + list(by))
    extra = extra or {}
    ids = [col(b).alias(b) for b in by] + [c.alias(k) for k, c in extra.items()]
    values = [clean_value(df, c).alias(c) for c in cols]
    wide = df.select(*ids, *values)
    return wide.unpivot(list(by) + list(extra), list(cols), COLUMN, VALUE)


def text_long_form(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Stack text columns into ``(*by, column_name, value)`` rows, nulls kept."""
    require_columns(df, list(cols) + list(by))
    wide = df.select(*[col(b).alias(b) for b in by], *[col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot(list(by), list(cols), COLUMN, VALUE)


def text_digest(text: Column) -> Column:
    """A digest of texts longer than ``HEAD`` characters, which stand for themselves otherwise (null)."""
    return F.when(F.length(text) > HEAD, F.sha2(text.cast("binary"), 256))


def sent_along(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A saved table marked for broadcast if it has at most ``most_rows`` rows; else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def positions(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of every row in ``order_by`` order without a single-partition
    window: rows are range-partitioned and sorted, each partition numbers its rows, and a small
    table of per-partition counts supplies the offsets.

    The numbered rows are saved before they are counted: read twice from a shuffle, the same partition
    number could stand for different rows."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = saved(tagged.withColumn("_part", F.shiftright(F.col("_row_tag"), _INDEX_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: the offsets table is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)),
    )
    return out.drop("_row_tag", "_part", "_offset")


def ranked(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank over the whole DataFrame in ``order_by`` order, computed distributed."""
    out = positions(df, order_by, "_pos")
    return out.withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_pos")


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """1-based ``row_number`` within each partition group, as a window. Use it for top-k cuts
    (Spark then keeps only k rows per group on each partition) or for groups of known small
    size; ``ranked_within`` ranks groups of any size."""
    w = Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def ranked_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """1-based rank within each group for groups of any size: rows are range-partitioned by
    ``(*partition_by, *order_by)``, so a large group spreads over many tasks; each task numbers
    its slice of a group, and the sizes of the group's earlier slices give the offset. The slices
    are saved first, as in ``positions``."""
    keys = [col(p) for p in partition_by]
    ranged = df.repartitionByRange(*keys, *order_by).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part", *keys).orderBy(*order_by)
    ranged = saved(ranged.withColumn("_local", F.row_number().over(local)))
    sizes = ranged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group: bounded by partitions x groups, not by rows.
    offsets = sizes.select("_part", *keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    out = ranged.join(offsets, ["_part", *partition_by])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_part", "_local", "_off")


def grouped_stats(
    values: DataFrame, keys: Sequence[str], aggs: Sequence[Column], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per-group aggregates plus the exact quantiles of ``value`` from ``distributed_quantiles``."""
    keys = list(keys)
    stats = values.groupBy(*keys).agg(*aggs)
    return stats.join(distributed_quantiles(values, keys, value, probs, names), keys, "left")


def distributed_quantiles(
    values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact quantiles per group (linear interpolation) without holding a group in one task.
    Output: ``(*keys, *names)``, one row per group with a value."""
    return quantiles_of(weighted_values(values, keys, value), keys, value, probs, names)


def weighted_values(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The distinct values of each group with the rows that hold them, as ``_w``, in order.

    Repeated values are collapsed on each partition. The distinct values are range-partitioned by
    ``(*keys, value)``, so even a group holding a third of all rows spreads over many tasks. They are
    saved, for ``quantiles_of`` and whatever else can be told from them.
    """
    keys = list(keys)
    v = F.col(value)
    weights = values.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    ranged = weights.repartitionByRange(*[F.col(k) for k in keys], v).withColumn("_part", F.spark_partition_id())
    inner = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return saved(ranged.withColumn("_run", F.sum("_w").over(inner)))


def quantiles_of(
    ranged: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Quantiles per group from its ``weighted_values``: running weights inside each partition plus the totals
    of the partitions before it give every value its rank interval; the values at the needed ranks are
    then picked by an ordinary aggregate."""
    keys = list(keys)
    v = F.col(value)
    parts = ranged.groupBy("_part", *keys).agg(F.sum("_w").alias("_pw"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    # One row per partition and group: bounded by partitions x groups, not by rows.
    parts = parts.select(
        "_part",
        *keys,
        F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pw").over(whole).alias("_n"),
    )
    pos = {}
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("_n") - 1)
        pos[f"_lo{i}"] = F.floor(at)
        pos[f"_hi{i}"] = F.ceil(at)
        pos[f"_fr{i}"] = at - F.floor(at)
    parts = parts.withColumns(pos)
    placed = ranged.join(parts, ["_part", *keys])
    end = F.col("_off") + F.col("_run")
    start = end - F.col("_w")

    def at_rank(r):
        return F.max(F.when((start <= r) & (r < end), v))

    picked = placed.groupBy(*keys).agg(
        *[at_rank(F.col(f"_lo{i}")).alias(f"_vlo{i}") for i in range(len(probs))],
        *[at_rank(F.col(f"_hi{i}")).alias(f"_vhi{i}") for i in range(len(probs))],
        *[F.max(f"_fr{i}").alias(f"_fr{i}") for i in range(len(probs))],
    )
    return picked.select(
        *keys,
        *[
            (F.col(f"_vlo{i}") + F.col(f"_fr{i}") * (F.col(f"_vhi{i}") - F.col(f"_vlo{i}"))).alias(n)
            for i, n in enumerate(names)
        ],
    )
