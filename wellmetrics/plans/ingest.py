"""Ingest jobs: file outcomes, validation with quarantine, the current job table and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.operators import current, kpis
from wellmetrics.plans import headers
from wellmetrics.plans.sqltext import latest_first
from wellmetrics.plans.tables import CANONICAL_TO_JOB_COLUMN, JOB_COLUMNS, jobs, table
from wellmetrics.sources import loader, sink
from wellmetrics.sources.storage import new_folder
from wellmetrics.sources.versioned import VersionedTable

JOB_ORDER = ("loaded_at", "file_id", "source_row")
#: Each merge reads all uploads, so their number is bounded and not that of the files in one merge.
MERGES = 4
FILES_PER_MERGE = 100


def load_job_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every uploaded file, with the loaded rows written to one job table whose
    columns carry the standard names of the files' headers."""
    outcomes = loader.file_outcomes(table(spark, data_dir, "source_files"), jobs(spark, data_dir))
    write_job_table(spark, data_dir, outcomes, new_folder(spark, "job_table"))
    return outcomes


def write_job_table(spark: SparkSession, data_dir: str, outcomes: DataFrame, path: str) -> None:
    """Writes the rows of all loaded files to ``path``.

    A column takes the canonical name that a loaded file's header for it was matched to through the
    column dictionary; one that no file has a matching header for keeps its name.
    """
    loaded = outcomes.where(F.col("status") == "loaded").select("file_id")
    names = headers.standardize_file_headers(spark, data_dir).join(loaded, "file_id", "left_semi")
    # At most one row per dictionary entry.
    known = names.where(F.col("standard_name").isin(*CANONICAL_TO_JOB_COLUMN)).select("standard_name").distinct()
    found = {CANONICAL_TO_JOB_COLUMN[r["standard_name"]]: r["standard_name"] for r in known.collect()}
    rows = jobs(spark, data_dir).join(loaded, "file_id", "left_semi")
    rows.withColumnsRenamed(found).write.parquet(path)


LOAD_JOB_DATASET_SQL = """
WITH n AS (SELECT file_id, count(*) AS rows FROM stimulation_jobs GROUP BY file_id),
f AS (SELECT f.file_id, f.file_type, f.size_bytes, coalesce(n.rows, 0) AS rows,
             CASE lower(trim(f.file_type)) WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json'
               WHEN 'xlsx' THEN 'excel' WHEN 'db' THEN 'database' END AS reader
      FROM source_files f LEFT JOIN n USING (file_id)),
s AS (SELECT *, CASE WHEN reader IS NULL THEN 'unsupported' WHEN size_bytes = 0 OR rows = 0 THEN 'empty'
                     ELSE 'loaded' END AS status FROM f)
SELECT file_id, file_type, status, reader, CASE WHEN status = 'loaded' THEN rows ELSE 0 END AS rows_loaded FROM s
"""


def validation_rules():
    """Row checks in order; the first failing rule names the reason."""
    well = F.regexp_replace(F.col("well_name"), r"^\s+|\s+$", "")
    return [
        ("missing_date", F.col("job_date").isNull() | (F.col("job_date") < F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))),
        ("missing_well", F.col("well_name").isNull() | (well == "")),
        ("depth_order", F.col("top_depth").isNotNull() & F.col("base_depth").isNotNull() & (F.col("top_depth") > F.col("base_depth"))),
    ]


def validate_and_quarantine_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every job row: valid rows go to a clean table, failing rows with their reason to a
    quarantine table; the two tables together hold every input row once. Both are written in
    one pass over the job table, as the two outcome folders of one write."""
    checked = jobs(spark, data_dir).withColumn("reason", current.validation_reason(validation_rules()))
    checked = checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    root = new_folder(spark, "jobs_checked")
    checked.write.partitionBy("outcome").parquet(root)
    keys = ["job_id", "file_id", "source_row"]
    # Read with the known schema, so an outcome without rows (no folder) reads as empty; the
    # outcome filter prunes to one folder.
    written = spark.read.schema(checked.schema).parquet(root)
    clean = written.where(F.col("outcome") == "clean")
    quarantine = written.where(F.col("outcome") == "quarantine")
    good = clean.select(*keys, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = quarantine.select(*keys, F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


VALIDATE_AND_QUARANTINE_JOBS_SQL = """
SELECT job_id, file_id, source_row, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN job_date IS NULL OR job_date < TIMESTAMP '1900-01-01' THEN 'missing_date'
                 WHEN well_name IS NULL OR regexp_replace(well_name, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_well'
                 WHEN top_depth > base_depth THEN 'depth_order' END AS reason
  FROM stimulation_jobs)
"""


def apply_uploads(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str, files_per_merge: int | None = None) -> DataFrame:
    """Merges uploaded files into the current job table under ``root``, in upload order, and returns the table.

    Files that wait are merged up to ``files_per_merge`` at a time, but recorded one by one: a later call, after a stop or with new uploads,
    goes on with the first file that is not yet in the table, and merges none twice. Unless given, that number is ``FILES_PER_MERGE``, or
    more where it takes more to be done in ``MERGES`` merges. Only parts of the table that hold jobs of these files are
    rewritten. Which version of a job is kept depends on the versions alone, not on how files are put together.
    """
    target = VersionedTable(spark, root)
    done = target.sources()
    # One id per file, as in the list of the uploads.
    order = [r["file_id"] for r in files.orderBy("uploaded_at", "file_id").select("file_id").collect() if r["file_id"] not in done]
    files_per_merge = files_per_merge or max(FILES_PER_MERGE, -(-len(order) // MERGES))
    first = max(target.commits(), default=-1) + 1
    for i in range(0, len(order), files_per_merge):
        chosen = order[i : i + files_per_merge]
        waiting = spark.createDataFrame([(f,) for f in chosen], files.select("file_id").schema)
        merged = rows.join(F.broadcast(waiting), "file_id", "left_semi")
        target.merge(first + i // files_per_merge, merged, "job_id", JOB_ORDER, chosen)
    current_jobs = target.read()
    return rows.limit(0) if current_jobs is None else current_jobs.select(*rows.columns)


def upsert_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current job table: a job sent again in a later upload replaces its earlier version."""
    root = new_folder(spark, "current_jobs")
    return apply_uploads(spark, jobs(spark, data_dir), table(spark, data_dir, "source_files"), root)


_JOB_LATEST_FIRST = latest_first(JOB_ORDER, JOB_COLUMNS, ("job_id",))

UPSERT_JOB_TABLE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_JOB_LATEST_FIRST}) AS rn
  FROM stimulation_jobs) WHERE rn = 1
"""


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("lease", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("kpi_id", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("run_at", T.TimestampType()),
    ]
)


def export_kpi_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cost-per-lease result as stamped JSON records and read the folder back."""
    result = kpis.cost_per_lease(jobs(spark, data_dir), "lease", "cost_usd")
    path = new_folder(spark, "export_cost_per_lease")
    sink.write_result(result, path, "cost_per_lease", "stimulation_all")
    return spark.read.schema(EXPORT_SCHEMA).json(path)
