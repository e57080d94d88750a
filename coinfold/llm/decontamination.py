"""Documents that hold benchmark items, found by greedy string tiling.

A document and an item are compared when they share a seed of ``MIN_WORDS``
consecutive words. Greedy string tiling then marks the longest common
passages first, each word at most once, down to seeds; reordered or
interrupted copies are still covered. An item counts as leaked into a document
when at least ``MIN_COVERAGE`` of its words are marked.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus, with_text_columns

MIN_WORDS = 5
MIN_COVERAGE = 0.8
SLICE_BYTES = 32_000_000
MATCHES = "leaked array<struct<item_id: bigint, coverage: double>>"


def window_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin value of every run of ``size`` word numbers (-1 is an unknown word)."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    keys, done = (ids + 2).astype(np.uint64), 1
    power = np.array([0x9E3779B97F4A7C15], np.uint64)
    while done * 2 <= size:
        keys, power, done = keys[:-done] * power + keys[done:], power * power, done * 2
    if done < size:
        # One more, overlapping, run of ``done`` words reaches ``size``.
        keys = keys[: done - size] * np.uint64(0xC2B2AE3D27D4EB4F) + keys[size - done :]
    return keys


def covered_words(doc: np.ndarray, item: np.ndarray, least: int = MIN_WORDS) -> int:
    """How many words of ``item`` greedy string tiling finds in ``doc``, in passages of ``least`` words or more."""
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
    size, covered = max(least, len(item)), 0
    while len(item) >= least:
        doc_keys, item_keys = window_keys(doc, size), window_keys(item, size)
        open_doc = np.convolve(free_doc, np.ones(size, int), "valid") == size if len(doc_keys) else free_doc[:0]
        found = []
        for t in range(len(item_keys)):
            if not free_item[t : t + size].all():
                continue
            at = np.flatnonzero((doc_keys == item_keys[t]) & open_doc)
            if t and free_item[t - 1]:
                # A match that could start one word earlier is found from there.
                at = at[(at == 0) | (doc[at - 1] != item[t - 1]) | ~free_doc[at - 1]]
            for p in at.tolist():
                room = min(len(doc) - p, len(item) - t)
                same = (doc[p : p + room] == item[t : t + room]) & free_doc[p : p + room] & free_item[t : t + room]
                run = room if same.all() else int(np.argmin(same))
                if run >= size:
                    found.append((-run, t, p))
        marked = False
        for run, t, p in sorted(found):
            if free_item[t : t - run].all() and free_doc[p : p - run].all():
                free_item[t : t - run] = free_doc[p : p - run] = False
                covered, marked = covered - run, True
        if marked:
            continue
        if size == least:
            break
        size = max(least, size // 2)
    return covered


class Seeds:
    """Words and seeds of one slice of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], min_words: int) -> None:
        self.min_words, self.vocabulary, self.items = min_words, {}, []
        for item_id, text in items:
            words = text.lower().split()
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            if len(ids) >= min_words:
                self.items.append((item_id, np.array(ids, np.int64)))
        keys = self.item_keys = [window_keys(ids, min_words) for _, ids in self.items]
        owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]

    def leaked(self, text: bytes, min_coverage: float) -> list[dict[str, object]]:
        """Items of the slice whose words the text covers to ``min_coverage``."""
        words = text.lower().split()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        if not len(self.keys) or len(ids) < self.min_words:
            return []
        keys = window_keys(ids, self.min_words)
        low = np.searchsorted(self.keys, keys)
        hit = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == keys)
        if not len(hit):
            return []
        high = np.searchsorted(self.keys, keys[hit], side="right")
        seeds = {}
        for p, a, b in zip(hit.tolist(), low[hit].tolist(), high.tolist()):
            for owner in self.owner[a:b].tolist():
                seeds.setdefault(owner, set()).add(p)
        out = []
        for owner, starts in sorted(seeds.items()):
            item_id, item = self.items[owner]
            # No more of the item can be covered than its words under a shared seed, wherever in the item the seed stands.
            shared = np.isin(self.item_keys[owner], keys[list(starts)])
            if np.count_nonzero(np.convolve(shared, np.ones(self.min_words, int))) < min_coverage * len(item):
                continue
            # Only words under a seed of this item can be tiled; a gap keeps separate passages apart.
            under = np.unique(np.add.outer(np.array(sorted(starts)), np.arange(self.min_words)))
            breaks = np.flatnonzero(np.diff(under) > 1) + 1
            coverage = covered_words(np.insert(ids[under], breaks, -1), item, self.min_words) / len(item)
            if coverage >= min_coverage:
                out.append({"item_id": item_id, "coverage": coverage})
        return out


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_coverage: float = MIN_COVERAGE,
               keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``leaked``: the items of ``benchmark (item_id, text)`` each text holds, with their coverage.

    The benchmark is read in slices of about ``SLICE_BYTES`` bytes, so what a
    task holds of it is bounded; documents are never shuffled. NULL and empty
    texts leak nothing, and items of fewer than ``min_words`` words (NULL ones
    too) are never found. Repeated items are each reported. All rows pass
    through with the columns ``keep`` (all by default).
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / SLICE_BYTES))
    out = docs
    for i in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()
        seeds = docs.sparkSession.sparkContext.broadcast(Seeds([(k, bytes(t)) for k, t in part], min_words))

        def found(texts: list[bytes], seeds=seeds) -> list[pa.Array]:
            return [pa.array([seeds.value.leaked(t, min_coverage) for t in texts],
                             pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))]

        last = i == slices - 1
        earlier = F.col("_earlier") if i else F.array().cast("array<struct<item_id: bigint, coverage: double>>")
        columns = [c for c in out.columns if c != "leaked"] if not last or keep is None else [*keep, *["_earlier"][: i > 0]]
        out = with_text_columns(out, found, MATCHES, columns)
        out = out.withColumn("leaked", F.concat(earlier, "leaked")).drop("_earlier")
        out = out if last else out.withColumnRenamed("leaked", "_earlier")
    return out


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored document that holds a benchmark item, with the item and the share of it found."""
    docs, items = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark")
    return with_leaks(docs, items, keep=["doc_id"]).select("doc_id", F.explode("leaked").alias("leak")).select("doc_id", "leak.*")
