"""Secrets in texts, scanned once per content and rule version, with DataFrame functions alone.

Texts are addressed by their SHA-256, as blobs. A ledger in shared storage holds
the findings of every blob under every rule version that was ever tried on it.
A scan first works out, from hashes alone, which pairs of blob and rule version
the ledger lacks; only texts of those are read again and searched. Findings then
go back to every document that holds the blob. A second run over the same
documents searches nothing, and a changed rule costs one pass of that rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus
from coinfold.llm.personal_data import matches
from coinfold.session import checkpoint_dir

LEDGER = "blob string, kind string, version int, spans array<struct<start: bigint, stop: bigint>>"
# Findings of one blob are copied this often, so that a text held by very many documents joins in as many tasks.
COPIES = 32


class Rule(NamedTuple):
    """``pattern`` finds candidates; its only group must be ``least`` characters long. Raise ``version`` on any change."""

    kind: str
    version: int
    pattern: str
    least: int


# The last repetition of each pattern is possessive, which keeps matching of very long runs off the stack.
RULES = [
    Rule("assign", 1, r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 12),
    Rule("access", 1, r"(AKIA[A-Z0-9]++)", 18),
    Rule("hex", 1, r"(?<![0-9a-f])([0-9a-f]{16,}+)", 16),
]


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def found_by(rule: Rule, text: Column) -> Column:
    """The rule's spans in ``text``; texts without any candidate are not taken apart."""
    long_enough = F.filter(matches(text, rule.pattern), lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, 1)) >= rule.least)
    spans = F.transform(long_enough, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast("array<struct<start: bigint, stop: bigint>>"))


def read_ledger(spark: SparkSession, ledger: str, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows of the present rule versions; a ledger never written to is empty."""
    try:
        rows = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], LEDGER)
    current = F.lit(False)
    for rule in rules:
        current = current | ((F.col("kind") == rule.kind) & (F.col("version") == rule.version))
    return rows.where(current)


def unseen_blobs(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(blob, doc_id, kinds)``: contents lacking findings of the rules ``kinds``, with one document that holds them."""
    blobs = docs.groupBy(blob_id(F.col("text")).alias("blob")).agg(F.min("doc_id").alias("doc_id"))
    known = read_ledger(docs.sparkSession, ledger, rules).groupBy("blob").agg(F.collect_set("kind").alias("known"))
    lacking = F.array_except(F.array(*[F.lit(r.kind) for r in rules]), F.coalesce("known", F.array().cast("array<string>")))
    return blobs.join(known, "blob", "left").select("blob", "doc_id", lacking.alias("kinds")).where(F.size("kinds") > 0)


def scan(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Search every text of ``docs (doc_id, text)`` for the rules not yet tried on it, and add the findings to ``ledger``.

    Each row of the ledger stands for itself, so a run stopped halfway leaves
    it right: the next one searches what is still lacking.
    """
    unseen = unseen_blobs(docs, ledger, rules).withColumnRenamed("doc_id", "_holder")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_blob", blob_id(F.col("text")))
    wanted = texts.join(unseen, (F.col("_blob") == F.col("blob")) & F.col("doc_id").eqNullSafe(F.col("_holder")))
    results = F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                 F.when(F.array_contains("kinds", r.kind), found_by(r, F.col("text"))).alias("spans"))
        for r in rules])
    wanted.select("blob", F.inline(results)).where(F.col("spans").isNotNull()).write.mode("append").parquet(ledger)


def with_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``struct(start, stop, kind)`` by start, then in the order of ``rules``.

    Positions count code points, ``stop`` exclusive. NULL and empty texts hold
    none. All rows pass through, repeated ones too, with the columns ``keep``
    (all by default); a column named ``secrets`` is replaced. ``doc_id`` may be
    NULL or repeated, as one path with several versions is.
    """
    scan(docs, ledger, rules)
    columns = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    order = F.array(*[F.lit(r.kind) for r in rules])
    found = read_ledger(docs.sparkSession, ledger, rules).where(F.size("spans") > 0).select("blob", "kind", F.inline("spans"))
    span = F.struct("start", F.array_position(order, F.col("kind")).alias("place"), "stop", "kind")
    # A set, as two runs at the same time may both have added a blob.
    per_blob = found.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("_spans")).select(
        F.col("blob").alias("_blob"), "_spans", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("_copy"))
    addressed = docs.select(*columns, blob_id(F.col("text")).alias("_blob"), F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int").alias("_copy"))
    secrets = F.transform(F.coalesce("_spans", F.array().cast(per_blob.schema["_spans"].dataType)),
                          lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    return addressed.join(per_blob, ["_blob", "_copy"], "left").select(*columns, secrets.alias("secrets"))


def number_of(kind: str) -> Column:
    """How many of the ``secrets`` are of one kind."""
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every stored document: counts by kind, all spans and their digest, by way of a ledger of this run."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    ledger = f"{checkpoint_dir(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"
    found = with_secrets(docs, ledger, keep=["doc_id"])
    counts = [number_of(r.kind).alias(f"n_{r.kind}") for r in RULES]
    joined = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
