"""Labelled documents: a bounded training sample and the held-out fold of a document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``fold`` when divided by ``folds``; false for NULL."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``max_rows`` bounds what is broadcast and what a trainer reads. Rows
    without an id or a label teach nothing and are left out.
    """
    picked = (
        labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isNotNull())
        .orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select(
        F.col("text").cast("string"), "label")
