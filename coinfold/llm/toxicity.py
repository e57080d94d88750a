"""Severity of toxic language by cumulative-link ordinal regression.

A text's toxicity is one weighted sum of its words, shared by all grades; an
ordered threshold per grade turns the sum into the chance of reaching that
grade. The result is the expected grade.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus, text_bytes, with_text_columns
from coinfold.llm.labelled import training_sample

MAX_TRAINING_ROWS = 20_000
GRADES = 3
EDGES = b".,;:!?'\"()[]{}<>*#$%&|-_"


def terms(text: bytes) -> Counter:
    """How often each lower-case word occurs, without punctuation around it."""
    return Counter(w.strip(EDGES) for w in text.lower().split())


@dataclass
class SeverityModel:
    """Weight of each term and the rising thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def reach(self, texts: list[bytes]) -> np.ndarray:
        """Chance of each text to reach grade 1, 2, ... (one column per grade)."""
        get = self.weights.get
        total = np.array([sum(get(w, 0.0) * np.log1p(n) for w, n in terms(t).items() if w in self.weights)
                          for t in texts])
        return 1 / (1 + np.exp(-np.clip(total[:, None] - self.thresholds[None, :], -30, 30)))


def telling_terms(sample: DataFrame, least_z: float = 5.0) -> list[bytes]:
    """Terms far more frequent in the toxic documents of ``sample (text, toxic)`` than in the others.

    The size of the sample bounds their number; a term in fewer than three toxic documents tells nothing yet.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(terms(t)) for t in text_bytes(batch.column(0))]
            toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for f in found for w in f], pa.binary()), pa.array(toxic)], ["term", "toxic"])

    sizes = dict(map(tuple, sample.groupBy("toxic").count().collect()))
    a, b = sizes.get(True, 0), sizes.get(False, 0)
    if not a:
        return []
    both = (F.col("inside") + F.col("outside") + 1) / (a + b + 2)
    apart = F.col("inside") / a - F.col("outside") / max(b, 1)
    rows = (
        sample.mapInArrow(distinct, "term binary, toxic boolean").groupBy("term")
        .agg(F.count_if("toxic").alias("inside"), F.count_if(~F.col("toxic")).alias("outside"))
        .where("inside >= 3 AND length(term) > 0")
        .withColumn("z", apart / F.sqrt(both * (1 - both) * (1 / a + 1 / max(b, 1))))
        .where(F.col("z") >= least_z).orderBy(F.desc("z"), "term").select("term").collect()
    )
    return [bytes(w) for w, in rows]


def severity_grades(counts: list[dict[bytes, int]], toxic: np.ndarray) -> np.ndarray:
    """0 for clean documents; toxic ones are graded 1 up by how often telling terms occur in them."""
    hits = np.array([sum(c.values()) for c in counts])
    cuts = np.quantile(hits[toxic], np.arange(1, GRADES - 1) / (GRADES - 1)) if toxic.any() else np.zeros(GRADES - 2)
    return np.where(toxic, 1 + (hits[:, None] > cuts[None, :]).sum(axis=1), 0)


def fit(counts: list[dict[bytes, int]], toxic: np.ndarray, words: list[bytes], steps: int = 500, rate: float = 0.2,
        shrink: float = 1e-5) -> SeverityModel:
    """Fit shared weights and ordered thresholds by gradient steps on the cumulative likelihood.

    ``counts`` holds how often each of the terms ``words`` occurs in each document.
    """
    grade = severity_grades(counts, toxic) if counts else np.zeros(0, int)
    place = {w: i for i, w in enumerate(words)}
    found = [(i, place[w], np.log1p(n)) for i, c in enumerate(counts) for w, n in c.items()]
    row, col, value = (np.array(v) for v in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    reached = (grade[:, None] >= np.arange(1, GRADES)[None, :]).astype(float)
    # Parameters: a weight per term, the first threshold, and the logarithm of each gap to the next.
    p = np.concatenate((np.zeros(len(words)), [2.0], np.zeros(GRADES - 2)))
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1 if counts else 1):
        w, gaps = p[: len(words)], np.exp(p[len(words) + 1 :])
        cut = p[len(words)] + np.concatenate(([0.0], np.cumsum(gaps)))
        total = np.bincount(row, value * w[col], len(counts))
        above = 1 / (1 + np.exp(-np.clip(total[:, None] - cut, -30, 30)))
        # P(grade = k) is the drop between neighbouring chances; its log-likelihood falls back on these slopes.
        edge = np.concatenate((np.ones((len(counts), 1)), above, np.zeros((len(counts), 1))), axis=1)
        at = np.arange(len(counts))
        chance = np.maximum(edge[at, grade] - edge[at, grade + 1], 1e-9)
        slope = edge * (1 - edge)
        by_total = -(slope[at, grade] - slope[at, grade + 1]) / chance / len(counts)
        by_cut = np.zeros(GRADES + 1)
        np.add.at(by_cut, grade, slope[at, grade] / chance / len(counts))
        np.add.at(by_cut, grade + 1, -slope[at, grade + 1] / chance / len(counts))
        by_cut = by_cut[1:GRADES]
        d = np.concatenate((
            np.bincount(col, value * by_total[row], len(words)) + shrink * w,
            [by_cut.sum()], [gaps[i] * by_cut[i + 1 :].sum() for i in range(GRADES - 2)]))
        first, second = 0.9 * first + 0.1 * d, 0.999 * second + 0.001 * d * d
        p -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    cut = p[len(words)] + np.concatenate(([0.0], np.cumsum(np.exp(p[len(words) + 1 :]))))
    return SeverityModel(dict(zip(words, p.tolist())), cut)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Learn ``labels (doc_id, toxic)`` from the texts of ``docs``, from at most ``max_rows`` labelled rows."""
    sample = training_sample(docs, labels, "toxic", max_rows).select("text", (F.col("label") > 0).alias("toxic"))
    words = telling_terms(sample)
    chosen = set(words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(w, n) for w, n in terms(t).items() if w in chosen] for t in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.map_(pa.binary(), pa.int64())), batch.column(1)], ["counts", "toxic"])

    rows = sample.mapInArrow(counted, "counts map<binary,bigint>, toxic boolean").collect()
    rows = sorted((sorted((bytes(w), n) for w, n in c.items()), y) for c, y in rows)
    return fit([dict(c) for c, _ in rows], np.array([y for _, y in rows], dtype=bool), words)


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``(doc_id, severity, toxic_chance)`` per row of ``docs``, repeated rows included.

    NULL and empty texts hold no terms. Other columns are ignored.
    """
    def scored(texts: list[bytes]) -> list[pa.Array]:
        reach = model.reach(texts).reshape(len(texts), -1)
        return [pa.array(reach.sum(axis=1)), pa.array(reach[:, 0])]

    return with_text_columns(docs, scored, "severity double, toxic_chance double", ["doc_id"])


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity (0 clean, up to 2) of every stored document, and whether it counts as toxic."""
    docs = read_corpus(spark, base_dir, "documents")
    model = train(docs, read_corpus(spark, base_dir, "labels"))
    return with_severity(docs, model).withColumn("toxic", F.col("toxic_chance") >= 0.5)
