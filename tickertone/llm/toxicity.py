"""Toxicity of whole texts by a small recurrent network over overlapping windows.

Each word enters as numbers that say how much more often it, and its four-letter
parts, stand in toxic texts than in others. A gated recurrent network reads each window of words in both directions, attention
pools its states, and a text is as toxic as its worst window. Windows overlap by half and
cover every word. All is trained in numpy on a bounded sample of labelled texts.

Null and blank texts score 0. Repeated rows score alike; extra
columns pass through unchanged. Without both kinds of labels every score is the
share of toxic texts in the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickertone.llm.text import LOWER, SPACED, owners, pieces, utf8, words

#: Labelled texts to fit on, at most; words in a window and from one window to the next.
SAMPLE_ROWS = 6_000
WINDOW = 32
STRIDE = 16

#: Slots for hashed words and word parts; steps of training, at least.
SLOTS = 1 << 18
STEPS = 600
INPUTS, STATES = 4, 6
PART = 4

LETTERS = SPACED.copy()
LETTERS[33:48] = LETTERS[58:65] = LETTERS[91:97] = LETTERS[123:127] = False


class Model(NamedTuple):
    word_odds: np.ndarray
    part_odds: np.ndarray
    net: dict[str, np.ndarray]
    scale: float
    shift: float


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of words and of their parts, where each text's words and each word's parts begin."""
    data, offsets = utf8(column)
    data = LOWER[data]
    found = words(data, offsets, LETTERS)
    parts = np.maximum(found.ends - found.starts - PART + 1, 1)
    bounds = np.concatenate(([0], np.cumsum(parts)))
    at = np.arange(bounds[-1]) + np.repeat(found.starts - bounds[:-1], parts)
    padded = np.concatenate((data, np.zeros(PART, np.uint8)))
    packed = sum(padded[at + i].astype(np.uint32) << np.uint32(8 * i) for i in range(PART)) if len(at) else at.astype(np.uint32)
    return (found.hashes % np.uint64(SLOTS)).astype(np.int64), (packed * np.uint32(2654435761) >> np.uint32(14)).astype(np.int64), found.bounds, bounds


def tally(slot: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How many clean and how many toxic texts hold each slot."""
    pairs = np.unique(doc * SLOTS + slot)
    return np.stack([np.bincount((pairs % SLOTS)[toxic[pairs // SLOTS] == k], minlength=SLOTS) for k in (0, 1)])


def odds(clean: np.ndarray, bad: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold something, as a log, drawn to 0 where few texts do."""
    ratio, prior = toxic.sum() / max((toxic == 0).sum(), 1), np.clip(toxic.sum() / 100, 1, 6)
    return np.log((bad + prior) / (clean * ratio + prior)).astype(np.float32)


def inputs(of_word: np.ndarray, of_part: np.ndarray, part_bounds: np.ndarray) -> np.ndarray:
    """Input numbers of each word, one row each and a last one of zeros, from the odds of words and parts."""
    x = np.zeros((len(of_word) + 1, INPUTS), np.float32)
    if len(of_word):
        x[:-1, 0] = of_word
        x[:-1, 1] = np.maximum.reduceat(of_part, part_bounds[:-1])
        x[:-1, 2] = np.add.reduceat(of_part, part_bounds[:-1]) / np.diff(part_bounds)
        x[:-1, 3] = 1
    return x


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows (-1 beyond a text's end), one row each, and the text of each window."""
    n = np.diff(bounds)
    many = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    doc = np.repeat(np.arange(len(n)), many)
    first = (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    at = first[:, None] + np.arange(WINDOW)
    return np.where(at < n[doc, None], at + bounds[doc, None], -1).astype(np.int32), doc


def forward(net: dict[str, np.ndarray], x: np.ndarray, at: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Logit of each window; with ``keep``, also what ``backward`` needs."""
    n, h2 = len(at), 2 * STATES
    states = np.empty((WINDOW, h2, n), np.float32)
    saved: dict = {"steps": {}}
    seq = x.T[:, at.T]
    for way, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        h = np.zeros((STATES, n), np.float32)
        wide, inner, outer = net[way + "w"], net[way + "u"], net[way + "c"]
        drive = np.tensordot(wide, seq, 1)
        for t in order:
            gates = sigmoid_(drive[:h2, t] + inner @ h)
            z, r = gates[:STATES], gates[STATES:]
            new = np.tanh(drive[h2:, t] + outer @ (r * h))
            if keep:
                saved["steps"][way, t] = (h, z, r, new)
            h = h + z * (new - h)
            states[t, :STATES] = h if way == "f" else states[t, :STATES]
            if way == "b":
                states[t, STATES:] = h
    energy = np.tensordot(states, net["a"], (1, 0))
    energy[at.T < 0] = -30
    weight = np.exp(energy - energy.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,thn->hn", weight, states)
    if keep:
        saved |= {"seq": seq, "states": states, "weight": weight, "pooled": pooled}
    return net["o"] @ pooled + net["k"][0], saved


def sigmoid_(x: np.ndarray) -> np.ndarray:
    """Logistic function through tanh, which neither overflows nor needs a clip."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def backward(net: dict[str, np.ndarray], s: dict, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the loss for every weight, given its slope by logit."""
    grad = {k: np.zeros_like(v) for k, v in net.items()}
    grad["o"], grad["k"][0] = s["pooled"] @ slope, slope.sum()
    pooled = net["o"][:, None] * slope
    by_weight = np.einsum("hn,thn->tn", pooled, s["states"])
    energy = s["weight"] * (by_weight - (s["weight"] * by_weight).sum(0))
    grad["a"] = np.einsum("tn,thn->h", energy, s["states"])
    states = s["weight"][:, None] * pooled + energy[:, None] * net["a"][:, None]
    for way, order, own in (("f", range(WINDOW - 1, -1, -1), slice(0, STATES)), ("b", range(WINDOW), slice(STATES, None))):
        dh = np.zeros_like(states[0, own])
        for t in order:
            h, z, r, new = s["steps"][way, t]
            dh = dh + states[t, own]
            dnew = dh * z * (1 - new**2)
            dz = dh * (new - h) * z * (1 - z)
            inside = net[way + "c"].T @ dnew
            gates = np.concatenate((dz, inside * h * r * (1 - r)))
            grad[way + "c"] += dnew @ (r * h).T
            grad[way + "u"] += gates @ h.T
            grad[way + "w"] += np.concatenate((gates, dnew)) @ s["seq"][:, t].T
            dh = dh * (1 - z) + inside * r + net[way + "u"].T @ gates
    return grad


def fit_net(x: np.ndarray, at: np.ndarray, toxic: np.ndarray, steps: int = STEPS, size: int = 256) -> dict[str, np.ndarray]:
    """Train on windows with labels, by Adam on shuffled batches."""
    rng = np.random.default_rng(7)
    shapes = {way + k: s for way in "fb" for k, s in (("w", (3 * STATES, INPUTS)), ("u", (2 * STATES, STATES)), ("c", (STATES, STATES)))} | {"a": (2 * STATES,), "o": (2 * STATES,), "k": (1,)}
    net = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    m, v = ({k: np.zeros_like(w) for k, w in net.items()} for _ in range(2))
    step = 0
    while step < steps and len(at):
        order = rng.permutation(len(at))
        for first in range(0, len(order), size):
            some = order[first : first + size]
            logits, saved = forward(net, x, at[some], keep=True)
            grad, step = backward(net, saved, ((sigmoid(logits) - toxic[some]) / len(some)).astype(np.float32)), step + 1
            for k, g in grad.items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                net[k] = net[k] - 0.02 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)
    return net


def worst(net: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray, size: int = 4096) -> np.ndarray:
    """The highest logit among the windows of each text."""
    at, doc = windows(bounds)
    logits = np.concatenate([forward(net, x, at[i : i + size])[0] for i in range(0, len(at), size)] or [np.zeros(0)])
    return np.maximum.reduceat(logits, np.searchsorted(doc, np.arange(len(bounds) - 1))) if len(doc) else logits


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Word and part odds, then the network on each text's most suspect windows and others, then the scale of scores."""
    if len(set(toxic.tolist())) < 2:
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
        nothing = np.zeros(SLOTS, np.float32)
        return Model(nothing, nothing, {}, 0.0, float(np.log(share / (1 - share))))
    parts = list(pieces([pa.RecordBatch.from_pydict({"text": texts, "toxic": toxic})]))
    counts = np.zeros((2, 2, SLOTS), np.int64)
    for piece in parts:
        word, part, bounds, part_bounds = slots(piece["text"])
        doc, own = owners(bounds), piece["toxic"].to_numpy()
        counts += tally(word, doc, own), tally(part, doc[owners(part_bounds)], own)
    rows, many = [], []
    for piece in parts:  # each text's own words count as if it were unseen
        word, part, bounds, part_bounds = slots(piece["text"])
        own = piece["toxic"].to_numpy()[owners(bounds)]
        unseen = lambda k, slot, own: odds(counts[k, 0, slot] - (1 - own), counts[k, 1, slot] - own, toxic)
        rows.append(inputs(unseen(0, word, own), unseen(1, part, own[owners(part_bounds)]), part_bounds)[:-1])
        many.append(np.diff(bounds))
    x = np.concatenate([*rows, np.zeros((1, INPUTS), np.float32)])
    bounds = np.concatenate(([0], np.cumsum(np.concatenate(many))))
    word_odds, part_odds = (odds(*c, toxic) for c in counts)
    at, of = windows(bounds)
    suspect = np.maximum(x[at, 0], x[at, 1]).max(1) + 1e-3 * x[at, 0].sum(1)
    ranked = np.lexsort((-suspect, of))
    rank = np.empty(len(of), np.int64)
    rank[ranked] = np.arange(len(of)) - np.searchsorted(of, of[ranked])
    some = np.flatnonzero((rank == 0) | (toxic[of] == 0) & (rank == np.bincount(of)[of] // 2))
    net = fit_net(x, at[some], toxic[of[some]])
    logits, scale, shift = worst(net, x, bounds), 1.0, 0.0
    for _ in range(200):
        off = sigmoid(scale * logits + shift) - toxic
        scale, shift = scale - 0.1 * (off * logits).mean() - 0.001 * (scale - 1), shift - 0.3 * off.mean()
    return Model(word_odds, part_odds, net, float(scale), float(shift))


def fit_on(sample: DataFrame, toxic: str = "toxic") -> Model:
    """Fit on a bounded table of texts with labels 0 and 1."""
    rows = sample.select("doc_id", "text", toxic).toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows[toxic].to_numpy().astype(np.int64))


def score_texts(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            model = shipped.value
            word, part, bounds, part_bounds = slots(batch.column(text))
            logits = np.zeros(len(batch))
            if model.net:
                logits = worst(model.net, inputs(model.word_odds[word], model.part_odds[part], part_bounds), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.where(np.diff(bounds) > 0, sigmoid(model.scale * logits.astype(np.float64) + model.shift), 0.0))], names=[*batch.schema.names, score])

    kept = [f for f in docs.schema if f.name != score]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, T.StructType([*kept, T.StructField(score, T.DoubleType())]))
