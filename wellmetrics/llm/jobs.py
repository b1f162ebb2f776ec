"""The corpus jobs over the tables of a data folder: each takes ``(spark, data_dir)`` and returns one row per
document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.llm.archives import indexed_captures, read_archives, write_archives, write_index
from wellmetrics.llm.components import sized_for_join
from wellmetrics.llm.contamination import find_contamination
from wellmetrics.llm.languages import fit_languages, identify_languages
from wellmetrics.llm.licenses import find_notices
from wellmetrics.llm.packing import pack_documents
from wellmetrics.llm.quality import fit_quality, score_quality
from wellmetrics.llm.rendering import render_pages
from wellmetrics.llm.repeats import remove_repeats
from wellmetrics.llm.similar_sets import similar_groups
from wellmetrics.llm.token_counts import count_tokens
from wellmetrics.llm.vectors import near_vectors
from wellmetrics.llm.whitening import whiten
from wellmetrics.plans.tables import table
from wellmetrics.sources.storage import new_folder, saved

# Phrases whose exact places are counted apart from the approximate matches.
COUNTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
CONTEXT_TOKENS = 512
TOKENIZER_FILE = "byte_bpe_50k.json"


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document, for deciding what may be trained on: exact places of the main phrases,
    and all labels found when small edits are allowed."""
    found = find_notices(table(spark, data_dir, "documents"))
    exact = F.filter("matches", lambda m: (m.edits == 0) & m.phrase.isin(*COUNTED_PHRASES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda m: m.first_word)).alias("first_word"),
        F.array_max(F.transform("exact", lambda m: m.first_word)).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.similarity)), F.lit(0.0)).alias("score"),
        "matches",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page in WARC files, indexes what was written, and reports each capture from the index."""
    folder = new_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), f"{folder}/warc")
    write_index(read_archives(spark, f"{folder}/warc"), f"{folder}/index")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset", "length"]
    return indexed_captures(spark, f"{folder}/index").select(*columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences, with no two of one source or group of near copies in a sequence."""
    return pack_documents(with_packing_columns(table(spark, data_dir, "documents")), "tokens", "origin", "copies")


def with_packing_columns(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the document's ``tokens``, its source as ``origin`` and a mark of its near copies as ``copies``."""
    keyed = docs.select("doc_id", "text", F.col("source").alias("origin"), F.xxhash64("text").alias("text_key"))
    counted = count_tokens(keyed, tokenizer_path(), "text_key").groupBy("text_key").agg(F.first("n_tokens").alias("tokens"))
    grouped = similar_groups(keyed, keep=("origin", "text_key"))
    # Texts without words, and those that only rows without an id have, are in no group; their exact copies are alike.
    in_group = (F.col("n_shingles") > 0) & F.col("component_id").isNotNull()
    copies = F.when(in_group, F.xxhash64("component_id")).otherwise(F.col("text_key")).alias("copies")
    return grouped.join(sized_for_join(saved(counted)), "text_key").select("doc_id", "tokens", "origin", copies)


def tokenizer_path() -> str:
    """The vocabulary file, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a short context."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 90 per cent of their three-word shingles in common."""
    return similar_groups(table(spark, data_dir, "documents"), shingle=3, percent=90)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that language models are not fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that the corpus holds more than once."""
    found = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of at least 0.95."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(table(spark, data_dir, "pages"))


def is_contaminated() -> Column:
    """At least a twentieth of a document's words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words inside every document, and whether they make up too much of it."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def quality_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents whose quality labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    seen = docs.where(~quality_held_out(F.col("doc_id")))
    model = fit_quality(seen, table(spark, data_dir, "labels"), metadata=["n_chars"])
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), model)
    held_out = quality_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector along the four directions in which the vectors vary most, each scaled to variance 1."""
    found = whiten(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
