"""Language identification in two steps: the family first, then the language within it.

Languages whose texts use similar letter sequences form a family. A linear support vector machine for each
pair of families picks the family; inside it, one for each pair of languages decides. Close languages are thus
told apart by models that saw only them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letter-sequence features of a text, and labelled rows per language that the models are fitted on.
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
#: Shares that each language's rows are dealt to while the sample is picked.
SHARES = 64
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def text_features(text: str) -> np.ndarray:
    """Unit-length vector of hashed three-byte sequences over the whole text, damped by a square root."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    codes ^= codes >> np.uint32(15)
    codes *= np.uint32(0x2C1B3C6D)
    counts = np.sqrt(np.bincount(codes >> np.uint32(20), minlength=FEATURES).astype(np.float32))
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine for labels -1 and 1, by dual
    coordinate descent on the squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    weights, alpha, squares = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost) / squares[i], 0) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights.astype(np.float32)


@dataclass
class Vote:
    """One-versus-one machines over classes; the class with most votes wins, then the larger margin."""

    classes: list
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, classes: list) -> Vote:
        rows = []
        for a, b in combinations(range(len(classes)), 2):
            of = np.isin(labels, [a, b])
            rows.append(fit_machine(x[of], np.where(labels[of] == a, 1.0, -1.0)))
        return cls(classes, np.array(rows, np.float32).reshape(len(rows), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple:
        """The winning class and the smallest chance, by a logistic curve, that it beats another class."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        votes, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins, strict=True):
            votes[a if margin > 0 else b] += 1
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(range(len(self.classes)), key=lambda i: (votes[i], least[i]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * least[best])))


@dataclass
class LanguageModel:
    """A vote between families and, for each family, a vote between its languages."""

    families: Vote | None
    languages: list[Vote]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` and 0 for a null text or one without letters."""
        if not text or not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        x = text_features(text)
        family, sure = self.families.predict(x)
        language, surer = self.languages[family].predict(x)
        return language, min(sure, surer)


def language_families(centres: np.ndarray, wanted: int) -> list[list[int]]:
    """Merges the two groups with the most similar mean vectors until ``wanted`` are left."""
    groups = [[i] for i in range(len(centres))]
    while len(groups) > max(wanted, 1):
        means = [centres[g].mean(0) for g in groups]
        near = lambda pair: means[pair[0]] @ means[pair[1]] / np.linalg.norm(means[pair[0]]) / np.linalg.norm(means[pair[1]])
        a, b = max(combinations(range(len(groups)), 2), key=near)
        groups[a] += groups.pop(b)
    return groups


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fits the models on at most ``per_language`` texts of each language, picked by a hash of the text.

    Rows with a null language or text and texts without letters are not used. Without any usable row the model
    answers ``und`` throughout. Only the sample's feature vectors reach this process.
    """
    usable = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    usable = usable.where("language is not null and text is not null").withColumn("pick", F.xxhash64("text"))
    # A common language is first cut to the wanted number in each of several shares, so no task ranks all its rows.
    share = F.pmod("pick", F.lit(SHARES)).alias("share")
    in_share = Window.partitionBy("language", "share").orderBy("pick")
    first = Window.partitionBy("language").orderBy("pick")
    # Copies count once, so a text with many of them does not fill its language's sample.
    distinct = usable.select("language", "pick", share).distinct()
    bounds = distinct.withColumn("n", F.row_number().over(in_share))
    bounds = bounds.where(F.col("n") <= per_language).withColumn("n", F.row_number().over(first))
    bounds = bounds.where(F.col("n") <= per_language).groupBy("language").agg(F.max("pick").alias("last"))
    # One row per language.
    sample = usable.join(F.broadcast(bounds), "language").where("pick <= last").dropDuplicates(["language", "pick"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(r["language"], r["pick"], r["text"]) for r in batch.to_pylist() if has_letter(r["text"])]
            columns = [[k[0] for k in kept], [k[1] for k in kept], [text_features(k[2]).tobytes() for k in kept]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()), strict=True)],
                ["language", "pick", "features"],
            )

    rows = sorted(sample.mapInArrow(features, "language string, pick long, features binary").collect())
    if not rows:
        return LanguageModel(None, [])
    names = sorted({r["language"] for r in rows})
    x = np.array([np.frombuffer(r["features"], np.float32) for r in rows])
    y = np.array([names.index(r["language"]) for r in rows])
    centres = np.array([x[y == i].mean(0) for i in range(len(names))])
    families = language_families(centres, round(len(names) ** 0.5))
    family_of = {i: f for f, members in enumerate(families) for i in members}
    within = []
    for members in families:
        of = np.isin(y, members)
        within.append(Vote.fit(x[of], np.array([members.index(i) for i in y[of]]), [names[i] for i in members]))
    between = Vote.fit(x, np.array([family_of[i] for i in y]), list(range(len(families))))
    return LanguageModel(between, within)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each row's whole text, all other columns kept.

    Existing columns of these names are replaced. Null, empty and letterless texts give ``und`` and 0.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(at)]
            answer = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *answer], [*batch.schema.names, "lang_pred", "score"])

    answer = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, answer)
