"""Quality of texts by a factorisation machine over hashed words, structure statistics and metadata.

Every pair of features has a weight of its own, the product of two short vectors, so "many line breaks" can count
for something else beside "few distinct words" than alone. The sum over all pairs is half the difference between the
square of the summed vectors and the sum of their squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets for words, and for each statistic or metadata column.
WORD_BUCKETS = 4096
LEVELS = 16
#: Distinct texts per label that the machine is fitted on, and the length of each feature's vector.
SAMPLE_PER_LABEL = 2000
RANK = 8

_WORD = re.compile(r"\S+")
_SPACE, _DIGIT, _UPPER, _LOWER, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[list(b" \t\n\r\f\v")] = _SPACE
_KIND[list(b"0123456789")] = _DIGIT
_KIND[ord("A") : ord("Z") + 1] = _UPPER
_KIND[ord("a") : ord("z") + 1] = _LOWER
_KIND[128:] = _LOWER  # parts of letters outside ASCII


def _level(share: float) -> int:
    """A share from 0 to 1 as one of ``LEVELS`` steps that are finer near 0."""
    return min(int(math.sqrt(max(share, 0.0)) * LEVELS), LEVELS - 1)


def _size_level(size: float | None) -> int:
    """The order of magnitude of a count; the last step stands for a missing one."""
    if size is None or not math.isfinite(size):
        return LEVELS - 1
    return min(int(math.log2(1 + max(size, 0.0)) / 1.5), LEVELS - 2)


def structure_levels(text: str, words: Counter) -> list[int]:
    """Steps of the statistics that describe how a text is built, whatever its language."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[data], minlength=5) if len(data) else np.zeros(5, int)
    n_bytes, n_words = max(len(data), 1), max(sum(words.values()), 1)
    letters = max(int(kinds[_UPPER] + kinds[_LOWER]), 1)
    lines = text.split("\n")
    marks = sum(n for w, n in words.items() if not w[-1].isalnum())
    signs_alone = sum(n for w, n in words.items() if not any(c.isalnum() for c in w[:8]))
    return [
        _size_level(sum(words.values())),
        _level(kinds[_OTHER] / n_bytes),
        _level(kinds[_DIGIT] / n_bytes),
        _level(kinds[_UPPER] / letters),
        _level(len(words) / n_words),
        _level(max(words.values(), default=0) / n_words),
        _level(len(set(lines)) / len(lines)),
        _level(marks / n_words),
        _level(signs_alone / n_words),
        _size_level(n_bytes / n_words),
    ]


N_STRUCTURE = 10


def text_features(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and weights of a text's features: its hashed words, with a summed square of 1, and one feature of
    weight 1 for each statistic and metadata value. A null text is an empty one."""
    words = Counter(_WORD.findall(text or ""))
    counts = np.zeros(WORD_BUCKETS, np.float32)
    for word, n in words.items():
        counts[crc32(word.lower().encode("utf-8", "replace")) % WORD_BUCKETS] += n
    at = np.flatnonzero(counts)
    weights = np.sqrt(counts[at])
    weights /= max(float(np.linalg.norm(weights)), 1.0)
    levels = structure_levels(text or "", words) + [_size_level(m) for m in metadata]
    fields = WORD_BUCKETS + np.arange(len(levels)) * LEVELS + np.array(levels)
    return np.concatenate([at, fields]).astype(np.int32), np.concatenate([weights, np.ones(len(levels), np.float32)])


@dataclass
class QualityModel:
    """A fitted machine: a constant, a weight per feature and a vector per feature; ``metadata`` names its columns."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...]

    def score(self, at: np.ndarray, x: np.ndarray) -> float:
        """The chance from 0 to 1 that a text with these features has the label 1."""
        scaled = self.vectors[at] * x[:, None]
        pairs = 0.5 * float((scaled.sum(0) ** 2 - (scaled**2).sum(0)).sum())
        z = self.constant + float(self.weights[at] @ x) + pairs
        return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))


def fit_machine(x: np.ndarray, y: np.ndarray, passes: int = 60, batch: int = 256, rate: float = 0.03, decay: float = 1e-4):
    """Constant, weights and vectors that fit labels ``y`` of 0 and 1 to the rows of ``x``: logistic loss, lowered
    by gradient steps of which each parameter's length adapts to its past gradients."""
    source = np.random.default_rng(0)
    constant, weights = np.zeros(1), np.zeros(x.shape[1])
    vectors = source.normal(0, 0.05, (x.shape[1], RANK))
    parameters = [constant, weights, vectors]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(passes):
        order = source.permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start : start + batch]
            part, squares = x[rows], x[rows] ** 2
            sums = part @ vectors
            z = constant + part @ weights + 0.5 * (sums**2 - squares @ vectors**2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
            slopes = [
                np.array([error.sum()]),
                part.T @ error + decay * weights,
                part.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * vectors + decay * vectors,
            ]
            step += 1
            for p, slope, m, s in zip(parameters, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return float(constant[0]), weights, vectors


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    per_label: int = SAMPLE_PER_LABEL,
) -> QualityModel:
    """Fits the machine on at most ``per_label`` distinct texts of each label, picked by a hash of the text.

    ``docs`` holds the texts and any numeric ``metadata`` columns, ``labels`` the labels 0 and 1, both under
    ``key``. Rows without a label, or with another one, are not used. With labels of one kind the model gives every
    text the same score: 1 or 0, and 0.5 without any labelled text. Only the sample's features reach this process.
    """
    metadata = tuple(metadata)
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    known = labels.select(F.col(key).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    picks = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("pick")).join(known, "id")
    picks = picks.select("pick", "label").distinct()
    chosen = [picks.where(F.col("label") == v).orderBy("pick").limit(per_label) for v in (0, 1)]
    # At most per_label rows of each label.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    extra = [F.col(m).cast("double").alias(f"m{i}") for i, m in enumerate(metadata)]
    sample = docs.select(F.xxhash64(text).alias("pick"), text, *extra).join(chosen, "pick")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [text_features(r["text"], [r[f"m{i}"] for i in range(len(metadata))]) for r in rows]
            yield pa.RecordBatch.from_pydict({
                "pick": pa.array([r["pick"] for r in rows], pa.int64()),
                "label": pa.array([r["label"] for r in rows], pa.int32()),
                "at": pa.array([at.tobytes() for at, _ in found], pa.binary()),
                "x": pa.array([x.tobytes() for _, x in found], pa.binary()),
            })

    sample = sample.dropDuplicates(["pick", "label"])
    rows = sorted(sample.mapInArrow(features, "pick long, label int, at binary, x binary").collect())
    size = WORD_BUCKETS + (N_STRUCTURE + len(metadata)) * LEVELS
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        certain = 0.0 if not len(y) else (30.0 if y[0] else -30.0)
        return QualityModel(certain, np.zeros(size, np.float32), np.zeros((size, RANK), np.float32), metadata)
    x = np.zeros((len(rows), size), np.float32)
    for i, r in enumerate(rows):
        x[i, np.frombuffer(r["at"], np.int32)] = np.frombuffer(r["x"], np.float32)
    constant, weights, vectors = fit_machine(x, y)
    return QualityModel(constant, weights.astype(np.float32), vectors.astype(np.float32), metadata)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a row's whole text has the label 1; other columns are kept.

    An existing column ``score`` is replaced, unless it is one of the model's metadata columns, which raises an
    error. Null texts are scored as empty ones.
    """
    if "score" in model.metadata:
        raise ValueError("a metadata column named score would be overwritten")
    docs = docs.drop("score")
    at = docs.columns.index(text_column)
    extra = [docs.columns.index(m) for m in model.metadata]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [[None if v is None else float(v) for v in batch.column(i).to_pylist()] for i in extra]
            scores = [
                model.score(*text_features(text.as_py(), [v[row] for v in values]))
                for row, text in enumerate(batch.column(at))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
