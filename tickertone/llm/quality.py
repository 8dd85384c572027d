"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one set of weights over hashed words and word shapes gives
each text a position on a scale, and ordered thresholds cut the scale into grades.
From them follow the expected grade and the chance of reaching a chosen grade, by
which texts are selected. The model is fitted on a bounded sample of rated texts and
scores every text whole. Null and blank texts have a feature of their own, repeated
rows score alike, and extra columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickertone.llm.text import BYTE_VALUES, SPACED, RangeHashes, owners, pieces, sums, utf8, word_ranges

#: Rated texts to fit on, at most; slots for hashed features; steps of gradient descent.
SAMPLE_ROWS = 6_000
SLOTS = 1 << 18
STEPS = 150

#: Letters and digits to one byte for each kind: the shape of a word.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[48:58], SHAPE[65:91], SHAPE[97:123], SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of the texts, and where each text's begin: two for a word, one for a text without words."""
    data, offsets = utf8(column)
    starts, ends = word_ranges(data, offsets, SPACED)
    bounds = np.searchsorted(starts, offsets)
    slots = np.empty((len(starts), 2), np.int64)
    for k, bytes_ in enumerate((data, SHAPE[data])):
        slots[:, k] = 1 + RangeHashes(BYTE_VALUES[bytes_]).of(starts, ends) % np.uint64(SLOTS // 2 - 1) + k * (SLOTS // 2)
    empty = np.flatnonzero(np.diff(bounds) == 0)
    return np.insert(slots.ravel(), 2 * bounds[empty], 0), 2 * bounds + np.searchsorted(empty, np.arange(len(bounds)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(texts: pa.Array, grades: np.ndarray, steps: int = STEPS) -> Model:
    """Weights and thresholds for grades 0, 1, ... by full-batch gradient descent with momentum and scaling (Adam)."""
    top = int(grades.max()) if len(grades) else 1
    found = [features(piece["text"]) for piece in pieces([pa.RecordBatch.from_pydict({"text": texts})])]
    slots = np.concatenate([np.zeros(0, np.int64), *(f for f, _ in found)])
    bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(b) for _, b in found)]))))
    counted, n = np.unique(owners(bounds) * SLOTS + slots, return_counts=True)
    doc, slot = counted // SLOTS, counted % SLOTS
    used, slot = np.unique(slot, return_inverse=True)
    share = n / np.diff(bounds)[doc]
    below = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / max(len(grades), 1)
    params = np.concatenate((np.zeros(len(used)), np.log((below + 0.01) / (1.01 - below))))
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1 if len(grades) else 1):
        theta = np.concatenate(([-np.inf], params[len(used) :], [np.inf]))
        z = np.bincount(doc, share * params[slot], minlength=len(grades))
        upper, lower = sigmoid(theta[grades + 1] - z), sigmoid(theta[grades] - z)
        chance = np.maximum(upper - lower, 1e-9)
        towards = np.zeros(top + 2)
        np.add.at(towards, grades + 1, upper * (1 - upper) / chance)
        np.add.at(towards, grades, -lower * (1 - lower) / chance)
        grad = np.concatenate((np.bincount(slot, share * (upper + lower - 1)[doc], minlength=len(used)), towards[1:-1])) / len(grades)
        grad[: len(used)] -= 1e-6 * params[: len(used)]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        params += 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        params[len(used) :] = np.maximum.accumulate(params[len(used) :])
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = params[: len(used)]
    return Model(weights, params[len(used) :])


def reach(model: Model, texts: pa.Array) -> np.ndarray:
    """Chance of each text to reach grade 1, 2, ... (one row per text)."""
    slots, bounds = features(texts)
    z = sums(model.weights[slots].astype(np.float64), bounds) / np.diff(bounds)
    return sigmoid(z[:, None] - model.thresholds)


def fit_on(sample: DataFrame, grade: str = "grade") -> Model:
    """Fit on a bounded table of texts with grades 0, 1, ..."""
    rows = sample.select("doc_id", "text", grade).toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows[grade].to_numpy().astype(np.int64))


def grade_texts(docs: DataFrame, model: Model, at_least: int = 1, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance that a text's grade is ``at_least`` or higher."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "tail_probability"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            chances = reach(shipped.value, batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances.sum(1)), pa.array(np.ascontiguousarray(chances[:, at_least - 1]))], names=[*batch.schema.names, *added])

    kept = [f for f in docs.schema if f.name not in added]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, T.StructType([*kept, *(T.StructField(n, T.DoubleType()) for n in added)]))
