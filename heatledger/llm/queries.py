"""Predefined queries that run each operator with its production settings on a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, toxic) and ``benchmark.parquet`` (item_id, text). Every query returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.decontamination import find_contamination
from heatledger.llm.language import identify_language, train_dictionaries
from heatledger.llm.licenses import scan_licenses
from heatledger.llm.line_templates import drop_template_lines
from heatledger.llm.mixing import SourceMixture, cyclic_weights
from heatledger.llm.near_duplicates import near_duplicate_classes
from heatledger.llm.quality import apply_quality_rules
from heatledger.llm.rows import text_or_empty
from heatledger.llm.sharding import plan_shards
from heatledger.llm.substrings import remove_repeated_passages
from heatledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 8


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    return train_toxicity(docs, labels.filter(~_in_fold(2, 4)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in repeated 35-word passages and hash the remaining words."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), whitespace_pattern, " "))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class (5-word shingles, similarity >= 0.8)."""
    return near_duplicate_classes(_read_documents(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(
        docs, build_toxicity_model(docs, read(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _in_fold(2, 4),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
        F.size("toxic_sentences").alias("n_toxic_sentences"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and summarize the matched benchmark items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    docs = _read_documents(spark, data_dir, "source")
    usage = SourceMixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules. ``base_failed`` flags texts that are too short or too repetitive."""
    base_rules = F.lit(["n_words", "repeat_word_share"])
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by size in bytes."""
    return plan_shards(_read_documents(spark, data_dir), n_shards=N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with recurring templates from each text and count the removed lines."""
    return drop_template_lines(_read_documents(spark, data_dir)).drop("dropped_lines")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents.

    A prediction is ``rejected`` if its margin over the second-best language is too small or the
    text contains no letters.
    """
    docs = _read_documents(spark, data_dir, "lang")
    dictionaries = train_dictionaries(docs.filter(~_in_fold(1, 3)))
    return identify_language(docs, dictionaries).select(
        "doc_id",
        _in_fold(1, 3),
        F.col("best_lang").alias("lang_pred"),
        F.col("lang_score").alias("score"),
        "margin",
        (F.col("language") == "und").alias("rejected"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document as comma-separated identifiers."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license",
    )
