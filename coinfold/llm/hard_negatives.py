"""Hard negatives for contrastive training, from lists that whole clusters of anchors share.

Anchors are clustered by direction. No vector ``v`` can have a larger inner
product with a unit-length member of a cluster than ``|v| cos(angle to the centre
- radius of the cluster)``. So one order of the candidates, by that bound, serves
every member: it walks the list and stops as soon as the bound proves that no
later candidate can enter its result.

Anchors go to the tasks in blocks of bounded size; candidates stay where they are
stored, and what a task finds in one batch shortens the walks of the next.
Positives come first, as their scores set the window in which negatives lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.llm.common import FirstRows, stored

POSITIVES = 5
NEGATIVES = 10
# Negatives must reach the lower and may not exceed the upper share, in percent, of their positive's score.
WINDOW = (30, 90)
SCALE = 256
ANCHOR_BLOCK = 32_768
CLUSTER_SIZE = 64
ROUNDS = 5
FIRST_STEP, LAST_STEP = 64, 2_048


class Wants(NamedTuple):
    """Lists to fill, one per entry: for the vector at ``anchor``, rows of its label (``same``) or others, scoring ``low`` to ``high``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


def whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors of one width as rows of whole numbers, held as doubles for fast products."""
    flat = vectors.flatten().to_numpy().astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


class Anchors:
    """Anchor vectors of one width, clustered by direction."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        directions = unit(vectors)
        self.centres = directions[:: CLUSTER_SIZE].copy()
        for _ in range(ROUNDS):
            self.cluster = (directions @ self.centres.T).argmax(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, self.cluster, directions)
            self.centres = np.where(sums.any(axis=1, keepdims=True), unit(sums), self.centres)
        cosines = np.einsum("ij,ij->i", directions, self.centres[self.cluster])
        self.radius = np.zeros(len(self.centres))
        np.maximum.at(self.radius, self.cluster, np.arccos(np.clip(cosines, -1, 1)))

    def search(self, best: FirstRows, wants: Wants, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every cluster's members walk their common list of the given candidates."""
        norms = np.linalg.norm(vectors, axis=1)
        angles = np.arccos(np.clip(unit(vectors) @ self.centres.T, -1, 1))
        # Room for rounding, so that the bound stays one.
        slack = 1e-6 * norms.max(initial=0)
        grouped = np.argsort(self.cluster[wants.anchor], kind="stable")
        ends = np.searchsorted(self.cluster[wants.anchor][grouped], np.arange(len(self.centres) + 1))
        for cluster in np.flatnonzero(np.diff(ends)):
            members = grouped[ends[cluster] : ends[cluster + 1]]
            bound = norms * np.cos(np.maximum(angles[:, cluster] - self.radius[cluster], 0)) + slack
            order, start, step = np.argsort(-bound), 0, FIRST_STEP
            while start < len(order):
                mark = np.maximum(best.least[members], wants.low[members])
                members = members[self.norms[wants.anchor[members]] * bound[order[start]] >= mark]
                if not len(members):
                    break
                rows = order[start : start + step]
                anchors, place = np.unique(wants.anchor[members], return_inverse=True)
                scores = (self.vectors[anchors] @ vectors[rows].T)[place]
                owner = wants.anchor[members][:, None]
                fits = (scores >= np.maximum(best.least[members], wants.low[members])[:, None]) & (scores <= wants.high[members][:, None])
                fits &= ((labels[rows] == self.labels[owner]) == wants.same) & (ids[rows] != self.ids[owner])
                member, row = np.nonzero(fits)
                best.add(members[member], ids[rows[row]], scores[member, row])
                start, step = start + step, min(2 * step, LAST_STEP)


def searched(rows: DataFrame, anchors: Anchors, wants: Wants, k: int, scale: int) -> DataFrame:
    """``(want, vec_id, score)``: each task's first ``k`` rows for every entry of ``wants``."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, wants))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, wants = shared.value
        best = FirstRows(len(wants.anchor), k)
        for batch in batches:
            if batch.num_rows:
                anchors.search(best, wants, batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), whole_numbers(batch.column("vector"), scale))
        want, vec_id, score = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(want), pa.array(vec_id), pa.array(score.astype(np.int64))], ["want", "vec_id", "score"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(walk, "want long, vec_id long, score long")
    order = Window.partitionBy("want").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector, width)`` of the rows that take part, one per ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("width"))


def mined(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
          window: tuple[int, int] = WINDOW, scale: int = SCALE, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for contrastive training.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is an
    expression of ``vec_id``. Scores are inner products of the vectors after
    each component was multiplied by ``scale`` and rounded down, exact below
    2 ** 53. An anchor's positives are the first rows of its label by score,
    its negatives for each of them the first rows of other labels whose score
    lies within ``window`` percent of the positive's; equal scores go to the
    smaller ``vec_id``.

    Rows with a NULL id, label or vector, or any component that is NULL or not
    finite, take no part. Of rows repeating an id, the one with the smallest
    label, then vector, counts. Vectors meet only those of their own width.
    Other columns are ignored.
    """
    rows = stored(usable_rows(vectors).withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "labelled-vectors")
    result = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for width, count in sorted(map(tuple, rows.where("anchor").groupBy("width").count().collect())):
        same_width, blocks = rows.where(F.col("width") == width), math.ceil(count / anchor_block)
        for block in range(blocks):
            part = same_width.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).orderBy("vec_id").toArrow()
            if part.num_rows and width:
                result = result.unionByName(_mined_block(same_width, part, positives, negatives, window, scale))
    return result


def _mined_block(rows: DataFrame, part: pa.Table, positives: int, negatives: int, window: tuple[int, int], scale: int) -> DataFrame:
    anchors = Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(), whole_numbers(part["vector"].combine_chunks(), scale))
    each = np.arange(part.num_rows)
    anything = np.full(part.num_rows, np.inf)
    found = searched(rows, anchors, Wants(each, -anything, anything, True), positives, scale).orderBy("want", "rank").toArrow()
    anchor, positive, score = (found[c].to_numpy() for c in ("want", "vec_id", "score"))
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    kept = low <= high
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "want": np.arange(kept.sum()), "anchor_id": anchors.ids[anchor[kept]], "positive_id": positive[kept], "positive_score": score[kept]}))
    wants = Wants(anchor[kept], low[kept].astype(np.float64), high[kept].astype(np.float64), False)
    return searched(rows, anchors, wants, negatives, scale).join(pairs, "want").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
