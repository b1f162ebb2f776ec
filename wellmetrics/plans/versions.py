"""How jobs and their labels change between uploads."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.plans.sqltext import csv, fin
from wellmetrics.plans.tables import JOB_COLUMNS, jobs
from wellmetrics.sources.storage import new_folder

# The text function below runs inside Python workers; it is shipped with each task, as the workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION_ORDER = ("loaded_at", "file_id", "source_row")
COMPARED_COLUMNS = tuple(c for c in JOB_COLUMNS if c not in ("job_id", *VERSION_ORDER))
LABEL_COLUMNS = ("region", "lease", "intervention_type")


def job_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each job, when it was valid, and which columns it changed, to audit restated costs.

    Rows that share a version are compared as a set. Long remarks are compared by their SHA-256, so the
    texts themselves stay out of the shuffle.
    """
    compared = [F.sha2(c, 256).alias(c) if c == "remarks" else F.col(c) for c in COMPARED_COLUMNS]
    versions = jobs(spark, data_dir).select("job_id", *VERSION_ORDER, F.struct(*compared).alias("row"))
    versions = versions.groupBy("job_id", *VERSION_ORDER).agg(F.collect_set("row").alias("rows"))
    costs = F.filter("rows.cost_usd", lambda c: ~F.isnan(c) & (F.abs(c) < float("inf")))
    versions = versions.withColumn("cost_usd", F.array_max(costs))

    in_order = Window.partitionBy("job_id").orderBy(*VERSION_ORDER)
    versions = versions.select(
        "job_id", "file_id", "source_row", "rows", "cost_usd",
        F.row_number().over(in_order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        F.lead("job_id").over(in_order).isNull().alias("current"),
        F.lag("rows").over(in_order).alias("before"),
        (F.col("cost_usd") - F.lag("cost_usd").over(in_order)).alias("cost_change"),
    )

    def values(rows: str, column: str):
        return F.array_sort(F.array_distinct(F.col(rows)[column]))

    changes = [F.when(~values("rows", c).eqNullSafe(values("before", c)), F.lit(c)) for c in COMPARED_COLUMNS]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*changes))).otherwise(F.array().cast("array<string>"))
    return versions.withColumn("changed_columns", changed).select(
        "job_id", "version", "file_id", "source_row", "valid_from", "valid_to", "current", "changed_columns",
        "cost_usd", "cost_change",
    )


JOB_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT job_id, loaded_at, file_id, source_row, max({fin('cost_usd')}) AS cost,
                  {csv(f'list_sort(list(DISTINCT {c})) AS s_{c}, count(*) > count({c}) AS n_{c}' for c in COMPARED_COLUMNS)}
           FROM stimulation_jobs GROUP BY ALL),
w AS (SELECT *, row_number() OVER o AS version, lead(loaded_at) OVER o AS valid_to, lead(job_id) OVER o IS NULL AS current,
             cost - lag(cost) OVER o AS cost_change,
             list_filter([{csv(f"CASE WHEN s_{c} IS DISTINCT FROM lag(s_{c}) OVER o OR n_{c} IS DISTINCT FROM lag(n_{c}) OVER o THEN '{c}' END" for c in COMPARED_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS changed
      FROM v WINDOW o AS (PARTITION BY job_id ORDER BY loaded_at, file_id, source_row))
SELECT job_id, version::INT AS version, file_id, source_row, loaded_at AS valid_from, valid_to, current,
       CASE WHEN version = 1 THEN [] ELSE changed END AS changed_columns, cost AS cost_usd, cost_change
FROM w
"""


@F.pandas_udf(T.StringType())
def without_accents(values: pd.Series) -> pd.Series:
    """Lower-case text without combining marks."""
    plain = lambda v: "".join(c for c in unicodedata.normalize("NFD", v) if unicodedata.category(c)[0] != "M").lower()
    return values.map(plain, na_action="ignore")


def label_table(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``(column_name, value, label, rows, spellings)`` for every distinct value of the given text columns.

    Values that differ only in case, blanks or accents share one label: the tidy form that most of their rows
    have, the smallest at a tie. Nulls have no label.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = df.select(F.inline(entries)).where("value is not null")
    values = values.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    tidy = F.trim(F.regexp_replace("value", r"\p{IsWhite_Space}+", " "))
    values = values.withColumn("tidy", tidy).withColumn("same", without_accents("tidy"))
    forms = values.groupBy("column_name", "same", "tidy").agg(F.sum("rows").alias("n"), F.count("*").alias("spellings"))
    labels = forms.groupBy("column_name", "same").agg(
        F.min(F.struct(-F.col("n"), F.col("tidy"))).getField("tidy").alias("label"), F.sum("spellings").alias("spellings")
    )
    return values.join(labels, ["column_name", "same"]).select("column_name", "value", "label", "rows", "spellings")


def with_labels(df: DataFrame, labels: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with each value of the columns replaced by its label; nulls and all other columns are unchanged."""
    names = df.columns
    for column in columns:
        of = labels.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("label").alias("_label"))
        df = df.join(of, column, "left").withColumn(column, F.col("_label")).drop("_label")
    return df.select(*names)


def harmonize_job_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label for all spellings of a region, lease or intervention type, so that KPIs per group are not split.

    Writes the job table with these labels to a new folder and returns the labels.
    """
    table = jobs(spark, data_dir)
    folder = new_folder(spark, "harmonized_jobs")
    label_table(table, LABEL_COLUMNS).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    with_labels(table, labels, LABEL_COLUMNS).write.parquet(f"{folder}/jobs")
    return labels
