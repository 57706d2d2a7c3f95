"""Toxic language learned from labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.linear_text import NgramModel, classify

MODEL = NgramModel(sizes=(3, 4, 5), lower=True)
TOXIC_FROM = 0.5


def score_toxicity(documents: DataFrame, labels: DataFrame, model: NgramModel = MODEL) -> DataFrame:
    """Per document the likelihood that it is toxic (`labels.toxic` = 1)."""
    return classify(model, documents, labels.select("doc_id", F.col("toxic").alias("label")), TOXIC_FROM)
