"""Linking job sheets to the well master and to the wells' production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmetrics.functions import col
from wellmetrics.operators.common import clean_value, require_columns


def normalize_well_name(c: Column) -> Column:
    """Trim white space at both ends, upper-case, and turn each inner run of white space into
    one hyphen: ``' mar 0000123 '`` becomes ``'MAR-0000123'``."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"\s+", "-"))


def reconcile_well_names(jobs: DataFrame, wells: DataFrame, name: str = "well_name",
                         master_name: str = "well_name", master_id: str = "well_id") -> DataFrame:
    """One row per distinct typed well name: its normalized form, the master well id it
    resolves to (null when none) and the number of job rows carrying it."""
    require_columns(jobs, [name])
    names = jobs.where(col(name).isNotNull()).groupBy(col(name).alias("well_name")).agg(
        F.count(F.lit(1)).alias("jobs")
    )
    names = names.withColumn("normalized_name", normalize_well_name(F.col("well_name")))
    master = wells.select(col(master_name).alias("normalized_name"), col(master_id).alias("well_id"))
    return names.join(master, "normalized_name", "left").select("well_name", "normalized_name", "well_id", "jobs")


def production_around_jobs(
    jobs: DataFrame,
    readings: DataFrame,
    days: int = 30,
    job_key: str = "job_id",
    well: str = "well_id",
    job_date: str = "job_date",
    reading_date: str = "reading_date",
    value: str = "oil_bbl",
) -> DataFrame:
    """For each job, the count and mean of its well's readings in the ``days`` days before and
    after the job day (the day itself in neither), and the change of the means.

    Readings are first reduced to one row per well and day; each job then looks up its
    ``2 * days`` neighbouring days by an equi-join on ``(well, day)``. The work per job is fixed,
    whatever the number of readings or jobs a well has.
    """
    v = clean_value(readings, value)
    daily = readings.select(col(well).alias("_well"), F.to_date(col(reading_date)).alias("_day"), v.alias("_v")).groupBy(
        "_well", "_day"
    ).agg(F.count("_v").alias("_n"), F.sum("_v").alias("_s"))
    base = jobs.select(col(job_key).alias(job_key), col(well).alias("_well"), F.to_date(col(job_date)).alias("job_day"))
    offsets = F.array(*[F.lit(o) for o in list(range(-days, 0)) + list(range(1, days + 1))])
    around = base.select("*", F.explode(offsets).alias("_off")).withColumn(
        "_day", F.date_add(F.col("job_day"), F.col("_off"))
    )
    hits = around.join(daily, ["_well", "_day"]).groupBy(job_key).agg(
        F.sum(F.when(F.col("_off") < 0, F.col("_n"))).alias("_nb"),
        F.sum(F.when(F.col("_off") < 0, F.col("_s"))).alias("_sb"),
        F.sum(F.when(F.col("_off") > 0, F.col("_n"))).alias("_na"),
        F.sum(F.when(F.col("_off") > 0, F.col("_s"))).alias("_sa"),
    )
    out = base.join(hits, job_key, "left")
    nb = F.coalesce(F.col("_nb"), F.lit(0)).cast("bigint")
    na = F.coalesce(F.col("_na"), F.lit(0)).cast("bigint")
    mean_b = F.when(nb > 0, F.col("_sb") / nb)
    mean_a = F.when(na > 0, F.col("_sa") / na)
    return out.select(
        job_key,
        F.col("_well").alias(well),
        "job_day",
        nb.alias("n_before"),
        mean_b.alias("mean_before"),
        na.alias("n_after"),
        mean_a.alias("mean_after"),
        (mean_a - mean_b).alias("change"),
    )
