"""Ranked lexical search without a document index.

The terms of all search items form one Aho-Corasick automaton, each term guarded
by a space on both sides. One pass of it over the texts counts how often each
document holds each term; the same pass counts all terms. From these counts come
the corpus statistics, and a second pass over the counts, not the texts, scores
every document for every item that shares a term with it.

Items are taken in blocks of a bounded number of terms, so the automaton that a
task holds does not grow with their number. Documents are never shuffled; a task
hands on no more than ``k`` rows per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinfold.llm.common import FirstRows, read_corpus, stored, with_text_columns

TOP = 50
BLOCK_TERMS = 200_000
PIECE_BYTES = 1 << 22
CELLS = 1 << 21
MERGE_PARTS = 64
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every byte that ends a term as a space, and A-Z in lower case. Bytes from 128 up belong to terms.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = "item_id long, doc_id long, score long"


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, terms)``: the distinct terms of each item; rows with the same id are one item."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select(F.col("item_id").cast("long"), F.explode(F.split(lowered, SEPARATORS)).alias("term"))
    return terms.where((F.col("term") != "") & F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.sort_array(F.collect_set("term")).alias("terms"))


class TermCounter:
    """Counts the given terms in texts by one automaton."""

    def __init__(self, terms: list[str]) -> None:
        self.size = len(terms)
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            # Bytes as characters, so that positions are those of the UTF-8 text.
            self.automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
        self.automaton.make_automaton()

    def hits(self, text: bytes) -> Iterator[np.ndarray]:
        """``(end, term)`` of every occurrence in a text that begins and ends with a space, piece by piece."""
        begin = 0
        while begin < len(text) - 1:
            end = text.find(b" ", min(begin + PIECE_BYTES, len(text) - 1))
            found = np.fromiter(self.automaton.iter(text[begin : end + 1].decode("latin-1")), np.dtype([("end", np.int64), ("term", np.int64)]))
            found["end"] += begin
            yield found
            begin = end

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms per text; then text number, term and count of each given term that occurs."""
        whole = b" " + b"".join(t.translate(PLAIN) + b" " for t in texts)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        letters = np.frombuffer(whole, np.uint8) != 32
        words = np.diff(np.searchsorted(np.flatnonzero(letters[1:] & ~letters[:-1]), begins))
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if self.size:
            for found in self.hits(whole):
                owner = np.searchsorted(begins, found["end"] - 1, side="right") - 1
                key, count = np.unique(owner * self.size + found["term"], return_counts=True)
                keys.append(key)
                counts.append(count)
        # A text cut between two pieces has a count from each.
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        return words, key // max(self.size, 1), key % max(self.size, 1), total


def with_term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(doc_id, length, terms, counts)``: numbers and counts of the ``terms`` in each text, and its terms in all."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    made: list[TermCounter] = []

    def counted(texts: list[bytes]) -> list[pa.Array]:
        if not made:
            made.append(TermCounter(shared.value))
        words, owner, term, count = made[0].count(texts)
        offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return [pa.array(words, pa.int64()), *(pa.ListArray.from_arrays(offsets, pa.array(c, pa.int64())) for c in (term, count))]

    return with_text_columns(docs, counted, "length long, terms array<long>, counts array<long>", ["doc_id"])


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def scored(counts: DataFrame, item_ids: np.ndarray, item_lists: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each task's ``k`` best documents per item, from ``counts`` with a ``measure`` per row."""
    every = np.concatenate(item_lists)
    begins = np.cumsum([0, *map(len, item_lists[:-1])])
    step = max(1, CELLS // (len(every) + len(weights)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = FirstRows(len(item_ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                terms, tf = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                measure = part.column("measure").to_numpy()[row]
                cells = np.zeros((len(weights), part.num_rows), np.int64)
                cells[terms, row] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * measure))
                scores = np.add.reduceat(cells[every], begins, axis=0)
                item, row = np.nonzero(scores >= np.maximum(first.least, 1)[:, None])
                first.add(item, part.column("doc_id").to_numpy()[row], scores[item, row])
        item, doc_id, score = first.rows()
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[item]), pa.array(doc_id), pa.array(score.astype(np.int64))], ["item_id", "doc_id", "score"])

    return counts.mapInArrow(best, FOUND)


def ranked(docs: DataFrame, items: DataFrame, k: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of ``docs (doc_id, text)`` that answer each item best.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Scores fall with a term's document frequency and with a text's
    length, in whole numbers. Only scores above 0 count; equal ones go to the
    smaller ``doc_id``. NULL and empty texts hold no term. Documents or items
    without an id take no part; repeated documents are ranked each, repeated
    items once. Other columns are ignored. An item's terms stay together, so
    a single item may exceed ``block_terms``.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    terms = stored(item_terms(items), "items")
    blocks = max(1, math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if not part:
            continue
        number = {t: i for i, t in enumerate(sorted({t for row in part for t in row["terms"]}))}
        counts = stored(with_term_counts(known, list(number)), "term-counts")
        documents, length = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not length:
            break
        holding = np.zeros(len(number), np.int64)
        for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        # The share of the average length, in decimals so that no product overflows.
        measure = F.expr(f"50 + (CAST(length AS DECIMAL(19, 0)) * {50 * documents}BD) div {length}BD").alias("measure")
        found = found.unionByName(scored(
            counts.where(F.size("terms") > 0).select("doc_id", measure, "terms", "counts"), np.array([r["item_id"] for r in part]),
            [np.array([number[t] for t in r["terms"]]) for r in part], term_weights(documents, holding), k))
    # First within parts of the documents, so that no task gets the rows of all others for an item.
    order = [F.desc("score"), F.asc("doc_id")]
    within = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty stored documents that share most with each benchmark item."""
    return ranked(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
