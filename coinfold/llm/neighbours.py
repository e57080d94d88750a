"""Nearest neighbours by randomly rotated one-bit codes.

Vectors are taken relative to their block's mean, rotated at random and
reduced to the signs of their components. From the packed signs and two
correction scalars per vector, a query estimates every inner product, with an
error bound that holds for nearly all vectors. Only vectors whose bound reaches
the best distances found so far are compared in full.

Vectors and queries are both dealt into blocks of bounded size, and each pair
of a query block and a vector block is one task's work; every block yields at
most ``k`` rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus, stored

NEIGHBOURS = 10
QUERY_EVERY = 100
BLOCK_ROWS = 16_384
QUERY_BITS = 6
BOUND = 2.5
FIRST = 10
SEED = 11


def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix; the same one for every block."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


class SignCodes:
    """One block of vectors as packed signs and correction scalars."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.width = vectors.shape[1]
        self.centre = vectors.mean(axis=0)
        self.turn = rotation(self.width)
        turned = (vectors - self.centre) @ self.turn
        self.norm = np.linalg.norm(turned, axis=1)
        padded = np.zeros((len(vectors), -(-self.width // 64) * 64), np.uint8)
        padded[:, : self.width] = turned > 0
        self.codes = np.packbits(padded, axis=1).view(np.uint64)
        self.ones = np.bitwise_count(self.codes).sum(axis=1)
        # Inner product of each unit vector with its own code.
        self.aligned = np.abs(turned).sum(axis=1) / np.maximum(self.norm, 1e-300) / math.sqrt(self.width)
        self.aligned[self.norm == 0] = 1.0

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distances from ``query``, and how far each may be off."""
        turned = (query - self.centre) @ self.turn
        length = float(np.linalg.norm(turned))
        low, steps = turned.min(), (1 << QUERY_BITS) - 1
        step = max((turned.max() - low) / steps, 1e-300)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        dot = np.zeros(len(self.codes))
        padded = np.zeros(self.codes.shape[1] * 64, np.uint8)
        for bit in range(QUERY_BITS):
            padded[: self.width] = (levels >> bit) & 1
            plane = np.packbits(padded).view(np.uint64)
            dot += float(1 << bit) * np.bitwise_count(self.codes & plane).sum(axis=1)
        # Signs are +1 and -1: twice the sum over set bits, less the sum over all.
        signed = (2 * (step * dot + low * self.ones) - (step * levels.sum(dtype=float) + low * self.width)) / math.sqrt(self.width)
        estimate = self.norm * signed / self.aligned
        spread = np.sqrt(np.maximum(1 - self.aligned**2, 0)) / self.aligned / math.sqrt(max(self.width - 1, 1))
        rounding = step / 2 / self.aligned
        off = 2 * self.norm * (BOUND * spread * length + rounding)
        return self.norm**2 + length**2 - 2 * estimate, off


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns query id, vector id and distance of each query's ``k`` nearest in the block, without itself."""
    codes, found = SignCodes(vectors), []
    for query_id, query in zip(query_ids, queries):
        guess, off = codes.distances(query)
        others = ids != query_id
        # True distances of the most promising vectors set the mark that the others' bounds must reach.
        first = np.flatnonzero(others)
        if len(first) > FIRST * k:
            first = first[np.argpartition(guess[first], FIRST * k)[: FIRST * k]]
        mark = np.sort(((vectors[first] - query) ** 2).sum(axis=1))[:k].max(initial=0)
        near = np.union1d(first, np.flatnonzero((guess - off <= mark) & others))
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], distance))[:k]
        found.append((np.full(len(order), query_id), ids[near][order], distance[order]))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL, not all zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of all ``vectors (vec_id, embedding)`` to each query.

    ``score`` is the Euclidean distance in double precision; equal distances
    go to the smaller ``vec_id``. Vectors that are NULL, all zero or hold
    anything but finite numbers take no part, nor do rows without an id; a row
    is compared with those of its own number of dimensions, and never with
    rows of its own id. Repeated rows are separate candidates but ask only once.
    Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = stored(
        vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("query"))
        .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))), "vectors")
    total, queries = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = (max(1, math.ceil(n / BLOCK_ROWS)) for n in (total, queries))
    width = F.size("vector").alias("width")

    def dealt(among: int) -> Column:
        # An integer like the exploded numbers: keys of two types would send the halves of a pair to different tasks.
        return F.pmod(F.xxhash64("vec_id"), F.lit(among)).cast("int")

    # Each vector meets every query block, and each query every vector block.
    left = rows.select(width, dealt(blocks).alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"), "vec_id", "vector")
    right = rows.where("query").dropDuplicates(["vec_id", "vector"]).select(width, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       dealt(query_blocks).alias("queries"), "vec_id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def searched(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if block.num_rows and asked.num_rows:
            found = search_block(*matrix(block), *matrix(asked), k)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, found))))

    keys = ["width", "block", "queries"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth stored embedding among all others."""
    return nearest(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
