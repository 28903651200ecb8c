"""A bounded sample of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by hash of the id.

    Of several labels for a document the largest counts; NULL labels and ids don't count. The
    sample has at most ``most`` rows of two numbers before it meets the texts, so it is sent to
    all tasks and no text is shuffled.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")
