"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of stored tables.  Its result is written to the shared work folder and
read again as the next stage's documents, so a failed run loses one stage at
most.  All but the last stage return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import contamination, near_duplicates, packing, quality_rules, secret_scan
from filmlake.llm.token_ids import tokenizer_path
from filmlake.operators.keys import join_nullsafe
from filmlake.session import work_dir
from filmlake.sources.tables import read_table


# Parts of texts that each worker remembers while packing.  It still holds them when the next run starts.
CACHED_PARTS = 400_000


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard quality rules.

    Rows that share an id, and rows without one, stay together if one of them passes.
    """
    good = quality_rules.stored_ledger(docs).filter(quality_rules.passes(quality_rules.STANDARD))
    return join_nullsafe(docs, good.select("doc_id").distinct(), ["doc_id"], "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id are not compared with others.  Of rows with equal id and text one stays.
    """
    kept = near_duplicates.find_groups(docs).filter("kept").select("doc_id").distinct()
    rest = join_nullsafe(docs, kept, ["doc_id"], "left_semi")
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = join_nullsafe(rest, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return join_nullsafe(rest, repeated, ["doc_id"], "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return contamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and `n_chars` brought up to date."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document as pieces placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), CACHED_PARTS)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    root = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs
