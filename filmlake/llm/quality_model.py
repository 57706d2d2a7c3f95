"""Text quality learned from labels: which documents are worth training on.

Case-keeping n-grams of one to four characters show junk such as symbol runs,
shouting and tables; the share of repeated word windows shows loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.linear_text import NgramModel, classify

MODEL = NgramModel(sizes=(1, 2, 3, 4), lower=False, repetition=True)
KEEP_FROM = 0.3


def score_quality(documents: DataFrame, labels: DataFrame, model: NgramModel = MODEL) -> DataFrame:
    """Per document the likelihood that it is of good quality (`labels.quality` = 1)."""
    return classify(model, documents, labels.select("doc_id", F.col("quality").alias("label")), KEEP_FROM)
