"""Header standardization: fuzzy matching of raw header names to a column dictionary.

Candidates are the dictionary's canonical names and aliases in dictionary order (a small,
fixed configuration shipped to each task with the function). Names are scored on executors by
an Arrow-batched pandas UDF, one distinct name per row, so no pair table is ever built.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.functions.similarity import Candidate, best_match

# Code of this module runs inside Python workers; ship it with each task by value so the
# workers need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


MATCH_TYPE = T.StructType(
    [
        T.StructField("canonical_name", T.StringType()),
        T.StructField("matched_text", T.StringType()),
        T.StructField("best_score", T.DoubleType()),
    ]
)


def dictionary_candidates(entries: Sequence[tuple[str, Sequence[str]]]) -> list[tuple[str, str]]:
    """``(canonical_name, text)`` candidates: for each entry in order, its canonical name and
    then its aliases in order."""
    out = []
    for canonical, aliases in entries:
        out.append((canonical, canonical))
        out.extend((canonical, a) for a in aliases or ())
    return out


def _matcher(candidates: Sequence[tuple[str, str]], threshold: float):
    prepared = [Candidate.of(text) for _, text in candidates]
    canon = [c for c, _ in candidates]

    def score(names: pd.Series) -> pd.DataFrame:
        rows = []
        for name in names:
            if name is None:
                rows.append((None, None, None))
                continue
            i, s = best_match(name, prepared)
            if i < 0:
                rows.append((None, None, None))
            else:
                rows.append((canon[i] if s > threshold else None, prepared[i].text, s))
        return pd.DataFrame(rows, columns=["canonical_name", "matched_text", "best_score"])

    return F.pandas_udf(score, MATCH_TYPE)


def match_names(
    df: DataFrame, name_col: str, candidates: Sequence[tuple[str, str]], threshold: float = 75.0
) -> DataFrame:
    """Score every distinct name against the candidates: ``(name, canonical_name,
    matched_text, best_score)``. ``canonical_name`` is set only when the best score is strictly
    above ``threshold``; the earliest candidate wins ties."""
    names = df.select(F.col(name_col)).where(F.col(name_col).isNotNull()).distinct()
    scored = names.select(F.col(name_col), _matcher(candidates, threshold)(F.col(name_col)).alias("_m"))
    return scored.select(name_col, "_m.canonical_name", "_m.matched_text", "_m.best_score")


def standardize_headers(
    headers: DataFrame,
    matches: DataFrame,
    file_col: str = "file_id",
    name_col: str = "raw_header",
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Give each header its standard name: the matched canonical name, else a supplied
    override, else the header unchanged. A header colliding with another of the same file (same
    standard name) is flagged, and such a file is rejected as a whole."""
    joined = headers.join(matches.select(name_col, "canonical_name"), name_col, "left")
    fallback = F.col(name_col)
    if overrides:
        mapping = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
        fallback = F.coalesce(mapping[F.col(name_col)], F.col(name_col))
    std = joined.withColumn("standard_name", F.coalesce(F.col("canonical_name"), fallback))
    # Windows per file: a file's headers are a small, bounded group.
    same_name = Window.partitionBy(file_col, "standard_name")
    per_file = Window.partitionBy(file_col)
    flagged = std.withColumn("collision", F.count(F.lit(1)).over(same_name) > 1)
    flagged = flagged.withColumn("file_rejected", F.max(F.col("collision")).over(per_file))
    return flagged.drop("canonical_name")


def standardize_columns(
    df: DataFrame,
    candidates: Sequence[tuple[str, str]],
    overrides: Mapping[str, str] | None = None,
    threshold: float = 75.0,
) -> DataFrame:
    """Rename a DataFrame's own columns to their matched canonical names (schema only, no data
    is read). Unmatched columns take an override or keep their name; two columns reaching one
    name raise."""
    prepared = [Candidate.of(text) for _, text in candidates]
    new_names = []
    for name in df.columns:
        i, s = best_match(name, prepared)
        if i >= 0 and s > threshold:
            new_names.append(candidates[i][0])
        else:
            new_names.append((overrides or {}).get(name, name))
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both map to {new!r}")
        seen[new] = old
    return df.toDF(*new_names)
