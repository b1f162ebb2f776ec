"""Oilfield KPIs: cost, chemical, drilling and production indicators.

Each KPI is a plain aggregate, so Spark runs it as a partial aggregate on every partition, one
shuffle on the group key (none for a whole-table KPI) and a final merge. Measures are read
through the null rules: NaN and infinities count as missing, sums of nothing are 0, and ratios
with a zero denominator are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col, finite, month_label, parse_date_text, rint_round
from wellmetrics.operators.common import clean_value, ranked, require_columns
from wellmetrics.operators.roles import resolve_role

# The nine chemical volume columns of the stimulation job sheet, in dictionary order.
CHEMICALS = (
    "solvent_m3",
    "acid_m3",
    "divergent_m3",
    "inhibitor_m3",
    "neutralizer_m3",
    "linear_gel_m3",
    "treated_water_m3",
    "brine_m3",
    "water_m3",
)

# Text answers that mean "not used" in chemical and treatment columns, compared lower-cased.
NOT_USED = ("no", "none", "na", "n/a")


def _measure(df: DataFrame, x: str | Column) -> Column:
    return clean_value(df, x) if isinstance(x, str) else finite(x.cast("double"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.where(col(key).isNotNull())


def _chemicals(df: DataFrame, chemicals: Sequence[str] | None) -> list[str]:
    if chemicals is not None:
        return require_columns(df, chemicals, "chemical column")
    present = [c for c in CHEMICALS if c in df.columns]
    if not present:
        raise ValueError("no chemical column found; name them explicitly")
    return present


def total_cost(df: DataFrame, cost: str | None = None) -> DataFrame:
    """One row: the sum of cost, negatives included; 0 when there is none."""
    cost = resolve_role(df, "cost", cost, "cost_usd")
    return df.agg(_sum0(_measure(df, cost)).alias("total_cost"))


def cost_per_lease(df: DataFrame, lease: str | None = None, cost: str | None = None) -> DataFrame:
    """Sum of cost per lease; null leases are dropped, all-null costs give 0."""
    lease = resolve_role(df, "lease", lease, "lease")
    cost = resolve_role(df, "cost", cost, "cost_usd")
    return _keyed(df, lease).groupBy(col(lease).alias(lease)).agg(
        _sum0(_measure(df, cost)).alias("total_cost")
    )


def _chemical_sums(df: DataFrame, chemicals: Sequence[str]) -> list[Column]:
    return [_sum0(_measure(df, c)).alias(c) for c in chemicals]


def chemical_usage(
    df: DataFrame, lease: str | None = None, chemicals: Sequence[str] | None = None
) -> DataFrame:
    """Volume of each chemical per lease in long form ``(lease, chemical, volume)``: one wide
    aggregate, then an unpivot of the small result."""
    lease = resolve_role(df, "lease", lease, "lease")
    chems = _chemicals(df, chemicals)
    wide = _keyed(df, lease).groupBy(col(lease).alias(lease)).agg(*_chemical_sums(df, chems))
    return wide.unpivot([lease], chems, "chemical", "volume")


def chemical_usage_matrix(
    df: DataFrame, lease: str | None = None, chemicals: Sequence[str] | None = None
) -> DataFrame:
    """Lease by chemical volumes, zero-filled, plus a total row (``lease`` null, ``is_total``
    true) over rows with a lease. One ``rollup`` pass."""
    lease = resolve_role(df, "lease", lease, "lease")
    chems = _chemicals(df, chemicals)
    rolled = _keyed(df, lease).rollup(col(lease)).agg(
        *_chemical_sums(df, chems), F.grouping(col(lease)).alias("_g")
    )
    return rolled.select(lease, (F.col("_g") == 1).alias("is_total"), *chems)


def chemical_share(df: DataFrame, chemicals: Sequence[str] | None = None) -> DataFrame:
    """Each chemical's volume and percentage of the grand total, ranked by volume; no rows
    unless the grand total is positive."""
    chems = _chemicals(df, chemicals)
    wide = df.agg(*_chemical_sums(df, chems))
    total = sum((F.col(c) for c in chems[1:]), F.col(chems[0]))
    long = wide.withColumn("grand_total", total).unpivot(["grand_total"], chems, "chemical", "volume")
    long = long.where(F.col("grand_total") > 0)
    # Nine rows at most: a single ordered window is bounded by the chemical count.
    w = Window.orderBy(F.col("volume").desc(), F.col("chemical"))
    return long.select(
        "chemical",
        "volume",
        (100.0 * F.col("volume") / F.col("grand_total")).alias("share_pct"),
        "grand_total",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def chemical_frequency(
    df: DataFrame,
    chemicals: Sequence[str] | None = None,
    text_cols: Sequence[str] = ("intervention_type",),
    k: int = 10,
) -> DataFrame:
    """The ``k`` items used on most rows. Numeric chemicals count rows with a value above 0
    (with the mean of those values); text columns count each value, labelled ``column: value``,
    skipping empty and not-used answers. ``pct`` is of all rows."""
    chems = _chemicals(df, chemicals)
    text_cols = require_columns(df, text_cols)
    aggs = []
    for i, c in enumerate(chems):
        v = _measure(df, c)
        aggs += [F.count_if(v > 0).alias(f"_c{i}"), F.avg(F.when(v > 0, v)).alias(f"_m{i}")]
    numeric = df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("item"),
                        F.lit("numeric").alias("kind"),
                        F.col(f"_c{i}").alias("count"),
                        F.col(f"_m{i}").alias("mean"),
                    )
                    for i, c in enumerate(chems)
                ]
            )
        ),
    )
    rows = df.agg(F.count(F.lit(1)))
    texts = None
    for t in text_cols:
        v = col(t)
        usable = v.isNotNull() & (v != "") & ~F.lower(v).isin(*NOT_USED)
        part = df.where(usable).groupBy(F.concat(F.lit(f"{t}: "), v).alias("item")).agg(
            F.count(F.lit(1)).alias("count")
        ).select("item", F.lit("text").alias("kind"), "count", F.lit(None).cast("double").alias("mean"))
        texts = part if texts is None else texts.unionByName(part)
    items = numeric
    if texts is not None:
        items = items.unionByName(texts)
    items = items.where(F.col("count") > 0)
    # Top-k over the whole item list: Spark keeps k rows per partition before merging.
    w = Window.orderBy(F.col("count").desc(), F.col("item"))
    top = items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "item",
        "kind",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        (100.0 * F.col("count") / rows.scalar()).alias("pct"),
    )


def operational_efficiency(df: DataFrame, volume: str = "total_fluid_m3", time: str = "reaction_hours") -> DataFrame:
    """Volume over time: each summed over its own non-null values; null when time sums to 0."""
    require_columns(df, [volume, time])
    agg = df.agg(_sum0(_measure(df, volume)).alias("volume"), _sum0(_measure(df, time)).alias("hours"))
    return agg.withColumn("efficiency", _ratio(F.col("volume"), F.col("hours")))


def average_drilling_time(df: DataFrame, time: str = "drilling_hours") -> DataFrame:
    """Mean drilling time per run and the number of runs with a time."""
    require_columns(df, [time])
    v = _measure(df, time)
    return df.agg(F.avg(v).alias("average_hours"), F.count(v).alias("n"))


def footage_drilled(df: DataFrame, footage: str = "footage_ft") -> DataFrame:
    """Total footage; negative corrections count as given."""
    require_columns(df, [footage])
    return df.agg(_sum0(_measure(df, footage)).alias("total_footage"))


def production_analysis(df: DataFrame, production: str = "oil_bbl", digits: int = 2) -> DataFrame:
    """Mean, maximum and minimum production, rounded half to even."""
    require_columns(df, [production])
    v = _measure(df, production)
    return df.agg(
        rint_round(F.avg(v), digits).alias("mean_oil"),
        rint_round(F.max(v), digits).alias("max_oil"),
        rint_round(F.min(v), digits).alias("min_oil"),
    )


def revenue_by_intervention(
    df: DataFrame, kind: str = "intervention_type", amount: str = "revenue_usd"
) -> DataFrame:
    """Revenue per intervention type, ranked, with the total and the mean across types on
    every row. Null types are excluded everywhere."""
    require_columns(df, [kind, amount])
    per = _keyed(df, kind).groupBy(col(kind).alias(kind)).agg(_sum0(_measure(df, amount)).alias("revenue"))
    out = ranked(per, [F.col("revenue").desc(), F.col(kind)])
    totals = per.agg(F.sum("revenue").alias("t"), F.avg("revenue").alias("m"))
    return out.select(
        kind,
        "revenue",
        "rank",
        totals.select("t").scalar().alias("total_revenue"),
        totals.select("m").scalar().alias("mean_revenue"),
    )


def average_cost_per_well(df: DataFrame, well: str = "well_name", cost: str = "cost_usd") -> DataFrame:
    """Jobs and mean cost per well name as written, ranked by mean cost (nulls last)."""
    require_columns(df, [well, cost])
    per = _keyed(df, well).groupBy(col(well).alias(well)).agg(
        F.count(F.lit(1)).alias("jobs"), F.avg(_measure(df, cost)).alias("mean_cost")
    )
    return ranked(per, [F.col("mean_cost").desc_nulls_last(), F.col(well)]).select(
        well, "jobs", "mean_cost", "rank"
    )


def monthly_production(df: DataFrame, date: str = "reading_date", production: str = "oil_bbl") -> DataFrame:
    """Mean production per calendar month over rows with a date and a value. Text dates are
    parsed first; text that is not a date drops its row."""
    require_columns(df, [date, production])
    v = _measure(df, production)
    when = col(date)
    if isinstance(df.schema[date].dataType, T.StringType):
        when = parse_date_text(when)
    rows = df.select(month_label(when).alias("month"), v.alias("_v")).where(
        F.col("month").isNotNull() & F.col("_v").isNotNull()
    )
    return rows.groupBy("month").agg(F.avg("_v").alias("mean_oil"), F.count(F.lit(1)).alias("n"))


def cost_by_category(df: DataFrame, category: str = "well_category", cost: str = "cost_usd") -> DataFrame:
    """Sum of cost per category, ranked largest first, ties by category."""
    require_columns(df, [category, cost])
    per = _keyed(df, category).groupBy(col(category).alias(category)).agg(
        _sum0(_measure(df, cost)).alias("total_cost")
    )
    return ranked(per, [F.col("total_cost").desc(), F.col(category)])


def _status(ratio: Column, low: float, high: float, warn_below=None, warn_above=None) -> Column:
    s = F.when(ratio.isNull(), F.lit(None)).when((ratio >= low) & (ratio <= high), "optimal")
    if warn_below is not None:
        s = s.when(ratio < warn_below, "warning")
    if warn_above is not None:
        s = s.when(ratio > warn_above, "warning")
    return s.otherwise("normal")


def chemical_efficiency(
    df: DataFrame,
    increase: Column,
    chemical_used: Column,
    by: Sequence[str] = ("lease",),
    optimal: tuple[float, float] = (0.8, 1.2),
    warning_below: float = 0.5,
) -> DataFrame:
    """Production increase per unit of chemical, as a ratio of sums per group, with a status:
    ``optimal`` inside the range (inclusive), ``warning`` below the threshold, else ``normal``."""
    by = list(by)
    src = df
    for b in by:
        src = src.where(col(b).isNotNull())
    agg = src.groupBy(*[col(b).alias(b) for b in by]).agg(
        _sum0(finite(increase)).alias("increase_sum"), _sum0(finite(chemical_used)).alias("chemical_sum")
    )
    ratio = _ratio(F.col("increase_sum"), F.col("chemical_sum"))
    return agg.withColumn("ratio", ratio).withColumn(
        "status", _status(F.col("ratio"), optimal[0], optimal[1], warn_below=warning_below)
    )


def cost_per_barrel(
    df: DataFrame,
    cost: Column,
    barrels: Column,
    by: Sequence[str] = ("lease",),
    optimal: tuple[float, float] = (10.0, 30.0),
    warning_above: float = 50.0,
) -> DataFrame:
    """Cost per barrel recovered, as a ratio of sums per group, with a status: ``optimal``
    inside the range (inclusive), ``warning`` above the threshold, else ``normal``."""
    by = list(by)
    src = df
    for b in by:
        src = src.where(col(b).isNotNull())
    agg = src.groupBy(*[col(b).alias(b) for b in by]).agg(
        _sum0(finite(cost)).alias("cost_sum"), _sum0(finite(barrels)).alias("increase_sum")
    )
    ratio = _ratio(F.col("cost_sum"), F.col("increase_sum"))
    return agg.withColumn("ratio", ratio).withColumn(
        "status", _status(F.col("ratio"), optimal[0], optimal[1], warn_above=warning_above)
    )


def drilling_efficiency(
    df: DataFrame,
    by: Sequence[str] = ("rig_name",),
    footage: str = "footage_ft",
    hours: str = "drilling_hours",
    npt: str = "npt_hours",
) -> DataFrame:
    """Per group: runs, footage, mean drilling time, rate of penetration (footage per drilling
    hour) and the non-productive share of all hours."""
    by = list(by)
    require_columns(df, by + [footage, hours, npt])
    f, h, n = _measure(df, footage), _measure(df, hours), _measure(df, npt)
    agg = df.groupBy(*[col(b).alias(b) for b in by]).agg(
        F.count(F.lit(1)).alias("runs"),
        _sum0(f).alias("footage"),
        F.avg(h).alias("mean_hours"),
        _sum0(h).alias("_h"),
        _sum0(n).alias("_n"),
    )
    return agg.select(
        *by,
        "runs",
        "footage",
        "mean_hours",
        _ratio(F.col("footage"), F.col("_h")).alias("rop"),
        _ratio(F.col("_n"), F.col("_h") + F.col("_n")).alias("npt_share"),
    )


def _complete(df: DataFrame, names: Sequence[str]) -> tuple[Column, dict[str, Column]]:
    vals = {n: _measure(df, n) for n in names}
    cond = F.lit(True)
    for v in vals.values():
        cond = cond & v.isNotNull()
    return cond, vals


def uplift_by_type(
    df: DataFrame, by: str = "intervention_type", before: str = "qo_before", after: str = "qo_after"
) -> DataFrame:
    """Per group, over rows with both rates: jobs, mean and total after-minus-before uplift."""
    require_columns(df, [by, before, after])
    cond, v = _complete(df, [before, after])
    uplift = F.when(cond, v[after] - v[before])
    return _keyed(df, by).groupBy(col(by).alias(by)).agg(
        F.count(uplift).alias("jobs"), F.avg(uplift).alias("mean_uplift"), _sum0(uplift).alias("total_uplift")
    )


def success_rate(
    df: DataFrame, by: str = "well_category", before: str = "qo_before", after: str = "qo_after"
) -> DataFrame:
    """Per group, over rows with both rates: jobs, jobs that raised the rate, and their share."""
    require_columns(df, [by, before, after])
    cond, v = _complete(df, [before, after])
    agg = _keyed(df, by).groupBy(col(by).alias(by)).agg(
        F.count_if(cond).alias("jobs"), F.count_if(cond & (v[after] > v[before])).alias("successes")
    )
    return agg.withColumn("success_rate", _ratio(F.col("successes").cast("double"), F.col("jobs")))


def result_per_unit_cost(
    df: DataFrame,
    by: str = "well_name",
    before: str = "qo_before",
    after: str = "qo_after",
    cost: str = "cost_usd",
    per: float = 1000.0,
) -> DataFrame:
    """Per group, over rows with both rates and a cost: uplift gained per ``per`` dollars."""
    require_columns(df, [by, before, after, cost])
    cond, v = _complete(df, [before, after, cost])
    agg = _keyed(df, by).groupBy(col(by).alias(by)).agg(
        F.count_if(cond).alias("jobs"),
        _sum0(F.when(cond, v[after] - v[before])).alias("uplift_sum"),
        _sum0(F.when(cond, v[cost])).alias("cost_sum"),
    )
    return agg.withColumn(
        "per_kusd", F.when((F.col("jobs") > 0) & (F.col("cost_sum") != 0), per * F.col("uplift_sum") / F.col("cost_sum"))
    )
