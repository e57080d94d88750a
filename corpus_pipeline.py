"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``docs``; a column of ``docs`` that an operator
also uses as a name of its own passes through unharmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm import decontamination, fingerprints, packing, personal_data, quality
from coinfold.llm.common import read_corpus, stored


def _wrapped(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("document"), "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality.train(docs, read_corpus(spark, base_dir, "labels"))
    scored = quality.with_quality(_wrapped(docs), model, keep=["document"])
    return scored.where(F.col("score") >= quality.KEEP_SCORE).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows without an id stay.

    A repeated row stays once; different texts that share an id all stay.
    """
    groups = fingerprints.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    found = decontamination.with_leaks(_wrapped(docs), read_corpus(spark, base_dir, "benchmark"), keep=["document"])
    return found.where(F.size("leaked") == 0).select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind, and recount ``n_chars``."""
    found = personal_data.with_spans(_wrapped(docs), personal_data.train(docs))
    masked = found.select("document", personal_data.masked_text(F.col("text"), F.col("spans")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the places of the packed pieces."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
