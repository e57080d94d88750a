"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A document's fingerprint has a bit set when more than half of its word
shingles' 64-bit hashes have it set. Two fingerprints link when they differ in
at most ``max_bits`` bits; documents linked directly or through others form
one component.

Two fingerprints that differ in at most ``d`` bits agree on at least two of
``d + 2`` bit blocks. Each distinct fingerprint is therefore sent once per pair
of blocks, keyed by the bits of that pair, and only fingerprints with the same
key are compared. Inside a key they are sorted by Gray rank, so neighbours
share most bits. Upper nodes hold the bits that all fingerprints below agree
on; two nodes whose agreed bits already differ in more than ``d`` places are
dropped with everything below them, and so are nodes that are linked already.
A task returns a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import batches_of, connected, merged_labels, read_corpus, stored, with_text_columns

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FANOUT = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    shingles = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in shingles], dtype="<u8")
    ones = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` per row of ``docs (doc_id, text)``, ``fp`` as a signed 64-bit number."""

    def hashed(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))]

    return with_text_columns(docs, hashed, "fp long", ["doc_id"])


def pair_masks(max_bits: int) -> list[int]:
    """One mask per pair of the ``max_bits + 2`` bit blocks."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the Gray-code order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _nodes(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the index, leaves first: start of each node, its agreed bits' mask and their pattern."""
    levels, width = [], FANOUT
    while True:
        starts = np.arange(0, len(values), width)
        every, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
        levels.append((starts, ~(every ^ some), every))
        if len(starts) == 1:
            return levels
        width *= FANOUT


def linked_in_group(values: np.ndarray, max_bits: int, pairs_at_once: int = 2048) -> np.ndarray:
    """Component label of every value of one key, ``values`` being in Gray order."""
    labels = np.arange(len(values))
    for lag in range(1, 4):
        near = np.flatnonzero(np.bitwise_count(values[lag:] ^ values[:-lag]) <= max_bits)
        labels = merged_labels(labels, near, near + lag)
    levels = _nodes(values)

    def open_pairs(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        starts, mask, agreed = levels[level]
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        differ = np.bitwise_count((agreed[a] ^ agreed[b]) & mask[a] & mask[b])
        return (differ <= max_bits) & ((low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b]))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        nonlocal labels
        for at in range(0, len(a), pairs_at_once):
            x, y = a[at : at + pairs_at_once], b[at : at + pairs_at_once]
            keep = open_pairs(level, x, y)
            x, y = x[keep], y[keep]
            if not len(x):
                continue
            step = np.arange(FANOUT)
            left = (x[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel()
            right = (y[:, None, None] * FANOUT + step[None, None, :] + 0 * step[None, :, None]).ravel()
            size = len(levels[level - 1][0]) if level else len(values)
            real = (left <= right) & (right < size)
            left, right = left[real], right[real]
            if level:
                descend(level - 1, left, right)
            else:
                near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
                labels = merged_labels(labels, left[near], right[near])

    descend(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return labels


def _links_of_task(table: pa.Table, max_bits: int) -> pa.RecordBatch:
    mask, key = table["mask"].to_numpy(), table["key"].to_numpy()
    values, node = table["fp"].to_numpy().view(np.uint64), table["node"].to_numpy()
    order = np.lexsort((gray_rank(values), key, mask))
    mask, key, values, node = mask[order], key[order], values[order], node[order]
    starts = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))))
    sizes = np.diff(np.append(starts, len(values)))
    group = np.repeat(np.arange(len(starts)), sizes)
    small = (sizes <= FANOUT)[group]
    labels = np.arange(len(values))
    for lag in range(1, int(sizes[sizes <= FANOUT].max(initial=1))):
        near = np.flatnonzero(small[lag:] & (group[lag:] == group[:-lag])
                              & (np.bitwise_count(values[lag:] ^ values[:-lag]) <= max_bits))
        labels = merged_labels(labels, near, near + lag)
    for at in np.flatnonzero(sizes > FANOUT):
        span = slice(starts[at], starts[at] + sizes[at])
        labels[span] = starts[at] + linked_in_group(values[span], max_bits)
    moved = np.flatnonzero(labels != np.arange(len(values)))
    return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[labels[moved]])], ["a", "b"])


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``nodes (fp, node)`` within ``max_bits`` bits of each other."""
    masks = [m - (1 << 64) if m >> 63 else m for m in pair_masks(max_bits)]
    keyed = nodes.select(
        "fp", "node",
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                            for i, m in enumerate(masks)])).alias("k"),
    ).select("k.mask", "k.key", "fp", "node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = batches_of(batches)
        if table is not None:
            yield _links_of_task(table, max_bits)

    return keyed.repartition("mask", "key").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. NULL,
    empty and blank texts have fingerprint zero and link like any other.
    Repeated rows are returned as often as they come; a NULL ``doc_id`` takes
    part but never names a component unless nothing else in it has an id.
    Columns beyond the two named are ignored.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    parts = connected(near_links(nodes.where(F.col("node").isNotNull()), max_bits))
    named = nodes.join(parts, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"))
