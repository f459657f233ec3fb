"""Score documents for quality with a regularised quadratic discriminant.

Each text becomes a dozen transformed statistics (:func:`statistics`). Documents with
a quality label give each class a mean and a covariance, which is shrunk towards the
covariance of both classes together and then towards a multiple of the identity. A
document's score is the chance of label 1 by the difference of the two log densities;
their Mahalanobis distances use Cholesky factors that are computed once.

The class sums are exact sums over all labelled rows outside the held-out quarter.
NULL texts are empty. Labels other than 0 and 1 and labels without a document are
ignored. If a class has no labelled document, every score is the smoothed share of label 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import held_out, map_texts, stored

THRESHOLD = 0.7
# How far each class covariance moves to the pooled one, and that to the identity.
POOLED = 0.1
IDENTITY = 0.02
EVEN = 20

# Groups of ASCII characters whose shares are among the statistics.
CHARACTERS = {
    "symbols": b"#*$%&|<>{}[]\\^~_=+@/",
    "shouts": b"!?",
    "stops": b".,;:",
    "digits": b"0123456789",
    "capitals": bytes(range(65, 91)),
}
_GROUPS = np.array([[c in g for c in range(256)] for g in CHARACTERS.values()], float).T


def statistics(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics per text."""
    rows = []
    for text in texts:
        coded = text.encode("utf-8", "replace")
        words, lines = text.split(), text.split("\n")
        counts = Counter(words)
        n = len(words)
        groups = np.bincount(np.frombuffer(coded, np.uint8), minlength=256) @ _GROUPS
        # Shares start from EVEN words, so that a few words alone make none extreme.
        rows.append(
            [
                np.log1p(n),
                np.log((len(text) - n + 5 * EVEN) / (n + EVEN)),
                *np.log((0.02 * EVEN + groups) / (n + EVEN)),
                np.log((len(counts) + EVEN) / (n + EVEN)),
                np.log((max(counts.values(), default=0) + 1) / (n + EVEN)),
                np.log(0.02 + (len(lines) - len(set(lines))) / (len(lines) + 4)),
                np.log((len(lines) + 1) / (n + EVEN)),
            ]
        )
    return np.array(rows).reshape(len(texts), len(CHARACTERS) + 6)


@dataclass
class Discriminant:
    """Both classes' means, inverse Cholesky factors and log determinants."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    offsets: list[float]
    share: float = 0.5

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        if not self.means:
            return np.full(len(x), self.share)
        bad, good = (
            offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets, strict=True)
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(sums: dict[int, np.ndarray]) -> Discriminant:
    """The discriminant from each class's sums of ``[1, x] [1, x]'``."""
    counts = {k: s[0, 0] for k, s in sums.items()}
    if set(sums) != {0, 1}:
        return Discriminant([], [], [], (counts.get(1, 0) + 1) / (sum(counts.values()) + 2))
    means = {k: s[0, 1:] / counts[k] for k, s in sums.items()}
    own = {k: s[1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k, s in sums.items()}
    total = sum(counts.values())
    pooled = sum(counts[k] * own[k] for k in own) / total
    whiten, offsets = [], []
    for k in (0, 1):
        # A class with few documents leans more on the pooled covariance.
        share = max(POOLED, len(pooled) / (len(pooled) + counts[k]))
        cov = (1 - share) * own[k] + share * pooled
        size = max(np.trace(cov) / len(cov), 1e-6)
        factor = np.linalg.cholesky((1 - IDENTITY) * cov + IDENTITY * size * np.eye(len(cov)))
        whiten.append(np.linalg.inv(factor))
        offsets.append(float(np.log(counts[k] / total) - np.log(np.diag(factor)).sum()))
    return Discriminant([means[0], means[1]], whiten, offsets)


def class_sums(labelled: DataFrame) -> dict[int, np.ndarray]:
    """For each ``quality``, the sum of the outer products of ``[1, x]`` over its rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch["quality"].to_numpy()
            x = np.array(batch["x"].to_pylist(), float)
            for k in (0, 1):
                rows = x[quality == k]
                if len(rows):
                    rows = np.hstack([np.ones((len(rows), 1)), rows])
                    outer = (rows.T @ rows).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k] * len(outer)), pa.array(range(len(outer))), pa.array(outer)],
                        ["quality", "at", "value"],
                    )

    parts = labelled.select("quality", "x").mapInArrow(add, "quality bigint, at bigint, value double")
    sums: dict[int, dict[int, float]] = {}
    for k, at, value in parts.groupBy("quality", "at").agg(F.sum("value")).collect():
        sums.setdefault(k, {})[at] = value
    side = len(CHARACTERS) + 7
    return {k: np.array([v[i] for i in range(side * side)]).reshape(side, side) for k, v in sums.items()}


def learn(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the documents of ``measured`` (``doc_id`` and statistics ``x``) that have labels."""
    usable = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int"))
    return fit(class_sums(measured.where(~held_out()).join(usable, "doc_id")))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of each document."""
    narrow = docs.select("doc_id", "text")
    return map_texts(narrow, {"x": "array<double>"}, lambda texts: [statistics(texts).tolist()])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's score and whether it reaches ``THRESHOLD``."""
    measured = stored(measure(docs), "text-statistics")
    model = learn(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["x"].to_pylist(), float).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(x) if len(x) else [], pa.float64())],
                ["doc_id", "score"],
            )

    scored = measured.mapInArrow(score, "doc_id bigint, score double")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, examples: DataFrame) -> DataFrame:
    """The documents that reach ``THRESHOLD``, with all their columns.

    The model learns from the labelled ``examples``, which can include documents that an
    earlier filter has taken out of ``docs``. Unless both classes are labelled, nothing tells
    them apart and every document stays.
    """
    labelled = examples.join(labels.where("quality IN (0, 1)").select("doc_id"), "doc_id", "left_semi")
    model = learn(measure(labelled), labels)
    if not model.means:
        return docs
    rows = docs.select(F.struct("*").alias("doc"), F.col("text"))
    scored = map_texts(rows, {"score": "double"}, lambda texts: [model.score(statistics(texts))])
    return scored.where(F.col("score") >= THRESHOLD).select("doc.*")
