"""The text operators run over the tables of a data folder.

Each job takes a session and the folder that holds one Parquet table per name,
and returns one row per document (or piece of one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import (
    contamination,
    infilling,
    mixing,
    near_duplicates,
    packing,
    privacy,
    quality_model,
    quality_rules,
    repeats,
    resampling,
    secret_scan,
    token_files,
    toxicity,
)
from filmlake.llm.near_duplicates import Similarity
from filmlake.llm.token_ids import tokenizer_path
from filmlake.session import work_dir
from filmlake.sources.tables import read_table


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the standard quality policy."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find identifiers, and the terms that give them away, in every document."""
    return privacy.span_digest(privacy.find_personal_data(read_table(spark, folder, "documents")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model learned from `labels`."""
    return quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def toxic_language(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model learned from `labels`."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids in binary shards and read them back."""
    target = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), target)
    return token_files.read_index(spark, target)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.find_groups(read_table(spark, folder, "documents"), Similarity(shingle_words=3, percent=85))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find items of `benchmark`, also slightly edited ones, in every document."""
    return contamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages that an earlier one already holds."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of `documents` that looks most like the texts of `benchmark`."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange documents for fill-in-the-middle training; checksums of the new texts and of the texts rebuilt from them."""
    texts = infilling.fill_in_middle(read_table(spark, folder, "documents"))
    rebuilt = infilling.restored(F.col("form"), F.col("output"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of sources takes from every document, in the order of training."""
    scheduled = mixing.schedule(read_table(spark, folder, "documents"))
    return mixing.by_position(scheduled.select(
        "doc_id", "size", "source_size", "target", "taken", F.get("passes", F.lit(0))["position"].alias("position")))
