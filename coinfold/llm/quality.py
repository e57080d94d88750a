"""Document quality by attention-based multiple-instance learning.

Only documents carry labels, but junk often fills just some passages. Each
passage of ``PASSAGE_WORDS`` words is encoded on its own; gated attention,
learned from the document labels, says how much each passage counts, and the
weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus, text_bytes, with_text_columns
from coinfold.llm.labelled import in_fold, training_sample

PASSAGE_WORDS = 60
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2

# Byte classes whose share of a passage is a feature.
CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!",
    b"|",
    b"#$%&*+/<=>@[\\]^_`{}~",
    bytes(range(128, 256)),
]


def passage_features(text: bytes) -> np.ndarray:
    """One row of features per passage; a text without words is one passage of zeros."""
    words = text.split()
    rows = []
    for at in range(0, len(words), PASSAGE_WORDS):
        part = words[at : at + PASSAGE_WORDS]
        joined = b"".join(part)
        size, count = len(joined), len(part)
        rows.append([
            *[(size - len(joined.translate(None, c))) / size for c in CLASSES],
            len(set(part)) / count, min(size / count, 40) / 10, count / PASSAGE_WORDS,
            sum(map(bytes.__eq__, part, part[1:])) / count, 1.0,
        ])
    return np.array(rows or [[0.0] * (len(CLASSES) + 5)], dtype=np.float32)


@dataclass
class AttentionModel:
    """Encoder ``e``, gated attention ``v``, ``u``, ``a`` and output ``c``, over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Score of each document whose passages begin at ``starts``, and what training needs of the way there."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["e"])
        t, g = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-(h @ w["u"])))
        s = (t * g) @ w["a"]
        s = np.exp(s - np.maximum.reduceat(s, starts)[bag])
        att = s / np.add.reduceat(s, starts)[bag]
        z = np.add.reduceat(att[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["c"] + w["b"][0], -30, 30)))
        return score, {"x": x, "h": h, "t": t, "g": g, "att": att, "z": z, "bag": bag}

    def gradients(self, score: np.ndarray, label: np.ndarray, k: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        w, n = self.weights, len(label)
        d = (score - label) / n
        dz = d[:, None] * w["c"]
        from_att = np.einsum("ij,ij->i", k["h"], dz[k["bag"]])
        mean = np.bincount(k["bag"], k["att"] * from_att, n)
        ds = k["att"] * (from_att - mean[k["bag"]])
        dt = ds[:, None] * w["a"] * k["g"] * (1 - k["t"] ** 2)
        dg = ds[:, None] * w["a"] * k["t"] * k["g"] * (1 - k["g"])
        dh = k["att"][:, None] * dz[k["bag"]] + dt @ w["v"].T + dg @ w["u"].T
        return {
            "c": k["z"].T @ d, "b": np.array([d.sum()]), "a": (k["t"] * k["g"]).T @ ds,
            "v": k["h"].T @ dt, "u": k["h"].T @ dg, "e": k["x"].T @ (dh * (1 - k["h"] ** 2)),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, epochs: int = 30, batch: int = 256,
        rate: float = 0.01, seed: int = 7) -> AttentionModel:
    """Train on documents given as passage features; with no documents, every score is one half."""
    rng = np.random.default_rng(seed)
    width = len(CLASSES) + 5
    every = np.concatenate(bags) if bags else np.zeros((1, width))
    shapes = {"e": (width, hidden), "v": (hidden, 8), "u": (hidden, 8), "a": (8,), "c": (hidden,), "b": (1,)}
    empty = not bags
    model = AttentionModel(
        every.mean(axis=0), every.std(axis=0) + 1e-3,
        {k: np.zeros(s) if empty or k == "b" else rng.normal(0, 0.3, s) for k, s in shapes.items()})
    model.mean[-1], model.scale[-1] = 0, 1
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = np.array([len(bags[i]) for i in chosen])
            score, kept = model.forward(np.concatenate([bags[i] for i in chosen]), np.cumsum(sizes) - sizes)
            step += 1
            for k, d in model.gradients(score, labels[chosen], kept).items():
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.999 * second[k] + 0.001 * d * d
                model.weights[k] -= (rate * first[k] / (1 - 0.9**step)
                                     / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8))
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AttentionModel:
    """Learn ``labels (doc_id, quality)`` from the texts of ``docs``, from at most ``max_rows`` labelled rows."""
    sample = training_sample(docs, labels, "quality", max_rows)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passage_features(t).tobytes() for t in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["x", "label"])

    rows = sorted(map(tuple, sample.mapInArrow(encoded, "x binary, label int").collect()))
    bags = [np.frombuffer(x, np.float32).reshape(-1, len(CLASSES) + 5) for x, _ in rows]
    return fit(bags, np.array([float(y) for _, y in rows]))


def with_quality(docs: DataFrame, model: AttentionModel, name: str = "score", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the column ``name``: the chance, 0 to 1, that the document is a good one.

    Only the column ``text`` is read for the score; NULL counts as empty. All
    rows pass through with the columns ``keep`` (all by default); a column
    already called ``name`` is replaced.
    """
    def scored(texts: list[bytes]) -> list[pa.Array]:
        bags = [passage_features(t) for t in texts]
        sizes = np.array([len(b) for b in bags])
        return [pa.array(model.forward(np.concatenate(bags), np.cumsum(sizes) - sizes)[0].astype(float))]

    return with_text_columns(docs, scored, f"{name} double", keep)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every stored document, by a model that never saw the held-out quarter's labels."""
    docs, labels = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels")
    model = train(docs, labels.where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD)))
    return with_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
