"""Running every KPI of a service line as one long result ``(kpi, key, metric, value)``.

Built-in KPIs come from a registry per service line; every line also gets the generic
statistics KPIs; stored formula KPIs of the line (matched case- and blank-insensitively) are
added last. Each KPI's result is flattened: text columns form the key, numeric columns become
metric rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions import col, finite, is_numeric
from wellmetrics.operators import categories, correlation, filters, formulas, histogram, kpis, stats, trends
from wellmetrics.operators.groups import for_each_group
from wellmetrics.operators.common import numeric_columns, string_columns, timestamp_columns

KpiFunction = Callable[[DataFrame], DataFrame]

BUILTIN_KPIS: dict[str, dict[str, KpiFunction]] = {
    "stimulation": {
        "TotalCost": lambda df: kpis.total_cost(df),
        "CostPerLease": lambda df: kpis.cost_per_lease(df),
        "ChemicalUsage": lambda df: kpis.chemical_usage(df),
        "OperationalEfficiency": lambda df: kpis.operational_efficiency(df),
    },
    "drilling": {
        "AverageDrillingTime": lambda df: kpis.average_drilling_time(df),
        "FootageDrilled": lambda df: kpis.footage_drilled(df),
    },
}


class KpiRegistry:
    """KPI functions by service line: the built-in ones, and those that callers add. Lines are compared trimmed and lower-cased."""

    def __init__(self) -> None:
        self._added: dict[str, dict[str, KpiFunction]] = {}

    def register(self, service_line: str, name: str, function: KpiFunction) -> None:
        """Adds a function from a table to a result, or replaces the one of this name."""
        self._added.setdefault(normalized_line(service_line), {})[name] = function

    def functions(self, service_line: str) -> dict[str, tuple[str, KpiFunction]]:
        """Source (``function`` for built-in ones, ``caller`` for added ones) and function of every KPI of a line, by name."""
        line = normalized_line(service_line)
        built_in = {name: ("function", f) for name, f in BUILTIN_KPIS.get(line, {}).items()}
        return built_in | {name: ("caller", f) for name, f in self._added.get(line, {}).items()}


def _generic(df: DataFrame, ids: Sequence[str]) -> dict[str, KpiFunction]:
    """Statistics over every measure and text column; ``ids`` are neither."""
    nums = [c for c in numeric_columns(df) if c not in ids]
    texts = [c for c in string_columns(df) if c not in ids]
    dates = timestamp_columns(df)
    out: dict[str, KpiFunction] = {}
    if nums:
        out["StatisticalSummary"] = lambda d: stats.summary_with_outliers(d, nums)
        out["NumericDistribution"] = lambda d: histogram.auto_histogram(d, nums)
    if len(nums) >= 2:
        out["CorrelationMatrix"] = lambda d: correlation.correlation_matrix(d, nums)
    if texts:
        out["TopCategories"] = lambda d: categories.top_categories(d, texts)
    if dates and nums:
        out["MonthlyTrend"] = lambda d: trends.monthly_stats(d, dates[0], nums)
    return out


def _generic_by(df: DataFrame, ids: Sequence[str], by: Sequence[str]) -> dict[str, KpiFunction]:
    """The statistics that are computed for each group."""
    nums = [c for c in numeric_columns(df) if c not in ids and c not in by]
    texts = [c for c in string_columns(df) if c not in ids and c not in by]
    out: dict[str, KpiFunction] = {}
    if nums:
        out["StatisticalSummary"] = lambda d: stats.grouped_summary(d, nums, by)
        out["NumericDistribution"] = lambda d: histogram.auto_histogram(d, nums, by=by)
    if texts:
        out["TopCategories"] = lambda d: categories.grouped_top_categories(d, texts, by, 10)
    if len(nums) >= 2:
        out["CorrelationMatrix"] = lambda d: correlation.grouped_correlation(d, nums, by)
    dates = [c for c in timestamp_columns(df) if c not in by]
    if dates and nums:
        out["MonthlyTrend"] = lambda d: trends.grouped_trends(d, dates[0], nums, by)
    return out


# Numeric columns that number the rows of a KPI's result, and so belong to its key.
KEY_NUMBERS = ("bin", "rank")


def flatten(result: DataFrame, kpi: str, by: Sequence[str] = ()) -> DataFrame:
    """A KPI result as ``(*by, kpi, key, metric, value)``: the text columns, and a bin or rank as
    ``bin 3``, joined with ``|`` as the key, and one row per other numeric column."""
    fields = [f for f in result.schema.fields if f.name not in by]
    numbers = [f.name for f in fields if is_numeric(f.dataType)]
    keys = [F.col(f.name).cast("string") for f in fields if f.name not in numbers and not isinstance(f.dataType, T.BooleanType)]
    keys += [F.concat(F.lit(f"{n} "), F.col(n).cast("string")) for n in numbers if n in KEY_NUMBERS]
    key = F.concat_ws("|", *keys) if keys else F.lit(None).cast("string")
    metrics = [n for n in numbers if n not in KEY_NUMBERS]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return result.select(*by, F.lit(kpi).alias("kpi"), key.alias("key"), F.inline(entries))


def normalized_line(service_line: str) -> str:
    return service_line.strip().lower()


def run_kpis(
    df: DataFrame,
    service_line: str,
    definitions: Sequence[formulas.KpiDefinition] = (),
    names: Sequence[str] | None = None,
    spec: filters.FilterSpec | None = None,
    groups: Mapping[str, Sequence[str]] | None = None,
    ids: Sequence[str] = (),
    by: Sequence[str] = (),
    functions: Mapping[str, KpiFunction] | None = None,
) -> DataFrame:
    """Every KPI of a service line on the filtered table, as ``(*by, kpi, key, metric, value)``.

    ``names`` restricts the KPIs; an unknown name raises. ``ids`` are columns that identify rows and are not
    measured. ``functions`` adds the caller's own KPIs by name, each from a table to a result. With ``by``, every
    KPI is computed for each group.
    """
    line = normalized_line(service_line)
    by = list(by)
    src = filters.apply_filters(df, spec) if spec is not None else df
    whole = {**BUILTIN_KPIS.get(line, {}), **(functions or {})}
    registry = {**whole, **(_generic_by(src, ids, by) if by else _generic(src, ids))}
    stored = {d.name: d for d in definitions}
    if names is not None:
        unknown = [n for n in names if n not in registry and n not in stored]
        if unknown:
            raise ValueError(f"unknown KPI: {', '.join(unknown)}")
        registry = {k: v for k, v in registry.items() if k in names}
        stored = {k: v for k, v in stored.items() if k in names}
    results = {name: for_each_group(f, src, by) if name in whole else f(src) for name, f in registry.items()}
    parts = [flatten(r, name, by) for name, r in results.items()]
    if stored:
        evaluated = formulas.evaluate_kpis(src, list(stored.values()), by, groups)
        parts.append(
            evaluated.select(
                *by,
                F.col("name").alias("kpi"),
                F.lit(None).cast("string").alias("key"),
                F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("value")).alias("metric"),
                F.col("value"),
            )
        )
    if not parts:
        raise ValueError(f"{line!r} has no KPI to run")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_values(
    df: DataFrame,
    functions: Mapping[str, tuple[str, KpiFunction]],
    definitions: Sequence[formulas.KpiDefinition] = (),
    by: Sequence[str] = (),
    groups: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One number per KPI and group: ``(*by, kpi, source, failed, value)``.

    ``functions`` come from a ``KpiRegistry``; the value of one is the first number of its result. ``definitions`` are stored formulas;
    they replace functions of the same name and, in the order given, each other. A formula that cannot be evaluated has ``failed`` true in every
    group. NaN and infinities count as null. Rows with a null group column are left out; without rows there are no groups.
    """
    by = list(by)
    stored = {d.name: d for d in definitions}
    used = {name: f for name, f in functions.items() if name not in stored}
    values = []
    for name, (_, function) in used.items():
        result = for_each_group(function, df, by)
        measure = next(f.name for f in result.schema.fields if f.name not in by and is_numeric(f.dataType))
        values.append(result.select(*by, F.lit(name).alias("kpi"), F.lit(False).alias("failed"), F.col(measure).cast("double").alias("value")))
    broken: set[str] = set()
    if stored:
        for b in by:
            df = df.where(col(b).isNotNull())
        evaluated = formulas.evaluate_kpis(df, list(stored.values()), by, groups)
        # Known once the formulas are analysed, so no table is read for it; at most one row per stored formula.
        broken = {r["name"] for r in evaluated.where("failed").select("name").collect()}
        values.append(evaluated.where("not failed").select(*by, F.col("name").alias("kpi"), "failed", "value"))
    entries = [(name, source) for name, (source, _) in used.items()] + [(name, "formula") for name in stored]
    expected = F.array(*[F.struct(F.lit(n).alias("kpi"), F.lit(s).alias("source"), F.lit(n in broken).alias("failed")) for n, s in entries])
    present = for_each_group(lambda table: table.agg(F.count(F.lit(1)).alias("_rows")), df, by).where("_rows > 0")
    found = reduce(DataFrame.unionByName, values).drop("failed")
    return present.select(*by, F.inline(expected)).join(found, [*by, "kpi"], "left").select(
        *by, "kpi", "source", "failed", finite(F.col("value")).alias("value")
    )
