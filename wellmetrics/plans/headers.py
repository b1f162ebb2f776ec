"""Header matching of uploaded job sheets against the column dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.operators import headers
from wellmetrics.plans.tables import table


def dictionary_candidates(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Candidates of the fixed column dictionary, in dictionary order."""
    rows = table(spark, data_dir, "column_dictionary").select("canonical_name", "aliases", "position").collect()
    entries = [(r["canonical_name"], list(r["aliases"] or [])) for r in sorted(rows, key=lambda r: r["position"])]
    return headers.dictionary_candidates(entries)


def match_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw header scored against the column dictionary."""
    raw = table(spark, data_dir, "source_headers")
    return headers.match_names(raw, "raw_header", dictionary_candidates(spark, data_dir), 75.0)


def standardize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard name of every header of every uploaded file, flagging colliding files."""
    raw = table(spark, data_dir, "source_headers")
    matches = match_header_names(spark, data_dir)
    out = headers.standardize_headers(raw, matches, "file_id", "raw_header")
    return out.select("file_id", "position", "raw_header", "standard_name", "collision", "file_rejected")


# What each general KPI needs: at least so many columns of each class.
FILE_KPIS = {
    "ResumenEstadístico": {"numerical": 1},
    "MatrizCorrelación": {"numerical": 2},
    "DistribuciónNumérica": {"numerical": 1},
    "TendenciaTemporal": {"numerical": 1, "date": 1},
    "ConteoPorCategoría": {"categorical": 1},
}
READABLE_TYPES = ("csv", "json", "xlsx", "db")


def list_file_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general KPIs that each uploaded file can give, with the columns they would use.

    Columns are found through the dictionary's names and aliases. A file of an unreadable type, an empty one, or one
    with colliding headers gives none.
    """
    matches = match_header_names(spark, data_dir)
    raw = table(spark, data_dir, "source_headers")
    standard = headers.standardize_headers(raw, matches, "file_id", "raw_header")
    rejected = standard.groupBy("file_id").agg(F.max("file_rejected").alias("rejected"))
    known = table(spark, data_dir, "column_dictionary").select("canonical_name", "data_type", F.col("position").alias("place"))
    found = raw.select("file_id", "raw_header").join(matches.select("raw_header", "canonical_name"), "raw_header")
    column = F.struct("place", F.col("canonical_name").alias("name"), F.col("data_type").alias("kind"))
    found = found.join(F.broadcast(known), "canonical_name").groupBy("file_id")
    # At most one entry for each of the dictionary's columns.
    found = found.agg(F.array_sort(F.collect_set(column)).alias("columns"))
    files = table(spark, data_dir, "source_files").join(found, "file_id", "left").join(rejected, "file_id", "left")
    readable = F.col("file_type").isin(*READABLE_TYPES) & F.coalesce(F.col("size_bytes") != 0, F.lit(True))
    readable = F.coalesce(readable, F.lit(False)) & ~F.coalesce("rejected", F.lit(False))
    columns = F.coalesce("columns", F.array().cast(found.schema["columns"].dataType))

    def of_kind(kind: str):
        return lambda c: c.kind == kind

    def entry(kpi: str, needs: dict[str, int]):
        usable = F.filter(columns, lambda c: c.kind.isin(*needs))
        met = F.lit(True)
        for kind, least in needs.items():
            met &= F.size(F.filter(columns, of_kind(kind))) >= least
        return F.struct(
            F.lit(kpi).alias("kpi"), (readable & met).alias("available"), usable["name"].alias("usable_columns")
        )

    return files.select("file_id", F.inline(F.array(*[entry(k, n) for k, n in FILE_KPIS.items()])))
