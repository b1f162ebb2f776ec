"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` whose result is written and read again as the
next one's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.llm.components import sized_for_join
from wellmetrics.llm.contamination import find_contamination
from wellmetrics.llm.jobs import is_contaminated, with_packing_columns
from wellmetrics.llm.languages import UNKNOWN, fit_languages, identify_languages
from wellmetrics.llm.packing import pack_documents
from wellmetrics.llm.repeats import remove_repeats
from wellmetrics.llm.similar_sets import similar_groups
from wellmetrics.plans.tables import table
from wellmetrics.sources.storage import new_folder, saved


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without any letter go."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Of rows that repeat an id, one
    stays if they are copies of each other."""
    groups = saved(similar_groups(docs))
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(sized_for_join(saved(others)), "doc_id", "left_anti")
    repeated = saved(groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    repeated = sized_for_join(repeated)
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that the corpus repeats; those that consist of nothing else go."""
    found = remove_repeats(docs)
    # A passage may begin or end inside a character, whose other bytes are then dropped as well.
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))
    found = found.withColumn("text", text).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size.cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    keyed = docs.withColumn("text_key", F.sha2("text", 256))
    found = find_contamination(keyed, table(spark, data_dir, "benchmark"), keep=("text_key",))
    tainted = saved(found.where(is_contaminated()).select("text_key").distinct())
    return keyed.join(sized_for_join(tainted), "text_key", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(with_packing_columns(docs), "tokens", "origin", "copies")


STAGES = [
    ("language", with_known_language),
    ("near_copies", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a data folder and returns the last one's result."""
    folder = new_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
