"""Scoring text quality with a linear model over character patterns.

A text is the set of its three-byte strings, which show layout, case and
symbols as well as words. Each string's indicator is scaled by the logarithm
of how much more common it is among good texts than among bad ones (the naive
Bayes ratio), and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import Texts, slices, texts_of
from .calibration import fit_logistic, probability
from .labelled import sample_labels

#: Numbers that strings are hashed to.
FEATURES = 1 << 16


class QualityModel(NamedTuple):
    """``ratios`` scale the indicators; the score is logistic in the ``weights``' sum over the scaled length."""
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        products, squares = self.ratios * self.weights, self.ratios ** 2
        margins = [products[x].sum() / max(1e-9, np.sqrt(squares[x].sum())) for x in distinct_strings(texts_of(texts))]
        return probability(np.array(margins, dtype=float) + self.bias, self.slope, self.offset)


def distinct_strings(texts: Texts) -> Iterator[np.ndarray]:
    """For each text, the sorted numbers of the three-byte strings in it."""
    data = texts.data.astype(np.uint32)
    codes = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    seen = np.zeros(FEATURES, dtype=bool)
    for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        seen[:] = False
        seen[codes[start:max(start, end - 2)]] = True
        yield np.flatnonzero(seen)


def descend(rows: list[np.ndarray], signs: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model for rows of ``(numbers, values)``, by dual coordinate descent."""
    weights, bias = np.zeros(FEATURES), 0.0
    alphas, random = np.zeros(len(rows)), np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            gradient = signs[i] * (weights[at] @ values + bias) - 1
            alpha = min(cost, max(0.0, alphas[i] - gradient / (values @ values + 1)))
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[at] += step * values
                bias += step
                alphas[i] = alpha
    return weights, bias


def fit(features: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit the model on three quarters of the rows and its probabilities on the rest."""
    counts = np.ones((2, FEATURES))
    for at, label in zip(features, labels):
        counts[label, at] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [(at, ratios[at] / max(1e-9, np.sqrt((ratios[at] ** 2).sum()))) for at in features]
    apart = np.arange(len(rows)) % 4 == 3
    weights, bias = descend([r for r, a in zip(rows, apart) if not a], np.where(labels[~apart] == 1, 1.0, -1.0))
    margins = np.array([weights[at] @ values + bias for (at, values), a in zip(rows, apart) if a])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias, *fit_logistic(margins, labels[apart]))


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 8000,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents, which the driver holds as sets of numbers.

    Null texts count as empty. With labels of one kind only, scores follow their share.
    """
    sample = F.broadcast(sample_labels(labels, label_col, max_rows, id_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            found = [x.astype(np.uint16).tobytes() for x in distinct_strings(texts_of(part.column("text")))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(found, pa.binary())],
                                             names=["id", "label", "strings"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = sorted(rows.mapInArrow(extract, f"id {id_type}, label int, strings binary").collect(), key=lambda r: (r["id"], r["strings"]))
    return fit([np.frombuffer(r["strings"], np.uint16).astype(np.int64) for r in found], np.array([r["label"] for r in found], dtype=int))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that ``text`` is good, 0 to 1. Null counts as empty; a text without strings gets the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(p.column(0)) for p in parts)]))

    return score(text)
