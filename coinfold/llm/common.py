"""Shared helpers: corpus scans, stored intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinfold.sinks.scratch import stored
from coinfold.sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table with the columns it was stored with."""
    return spark.read.parquet(table_path(base_dir, name))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every row of a string column; NULL counts as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def with_text_columns(
    docs: DataFrame, compute: Callable[[list[bytes]], Sequence[pa.Array]], added: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string) that ``compute`` makes from a batch of texts.

    ``keep`` names the columns to return beside them, all by default; a column
    that has an added one's name is replaced. Rows never leave their partition.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.fieldNames()]
    frame = docs.select(*kept, *([] if "text" in kept else ["text"]))
    schema = StructType(frame.select(*kept).schema.fields + new.fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(text_bytes(batch.column("text")))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], schema.fieldNames())

    return frame.mapInArrow(apply, schema)


def batches_of(iterator: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All batches of one task as a table, or None when the task has no rows."""
    batches = [b for b in iterator if b.num_rows]
    return pa.Table.from_batches(batches) if batches else None


def merged_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge components over the links ``a[i] - b[i]``; a component's label is its smallest index.

    ``labels`` holds the label of every index so far, each pointing at an
    index that labels itself.
    """
    labels = labels.copy()
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: each node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. Every
    step is a minimum per node (combined before the shuffle) and an equi-join,
    so a node with very many links is never gathered into one task.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        floor = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(floor, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")
        ).select("e.*").where("u != v").distinct()
        edges = stored(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


class FirstRows:
    """The first ``k`` rows of each of ``n`` lists, highest score first and then smallest id, as rows come in."""

    def __init__(self, n: int, k: int) -> None:
        self.k = k
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.zeros((n, k), np.int64)

    @property
    def least(self) -> np.ndarray:
        """Per list, the score below which no further row can enter; minus infinity while there is room."""
        return self.scores[:, -1]

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(lists)
        held, place = np.nonzero(self.scores[touched] > -np.inf)
        lists = np.concatenate([lists, touched[held]])
        ids = np.concatenate([ids, self.ids[touched[held], place]])
        scores = np.concatenate([scores, self.scores[touched[held], place]])
        order = np.lexsort((ids, -scores, lists))
        rank = np.arange(len(order)) - np.searchsorted(lists[order], lists[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.ids[lists[order], rank], self.scores[lists[order], rank] = ids[order], scores[order]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, id and score of every row held."""
        lists, place = np.nonzero(self.scores > -np.inf)
        return lists, self.ids[lists, place], self.scores[lists, place]
