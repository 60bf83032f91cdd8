"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, rows: int
) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones on every run.

    The ids of the sample are bounded by ``rows`` and so may be broadcast.
    """
    chosen = (
        labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
        .select(F.col(doc_id).alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(rows)
    )
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("text", "label")
