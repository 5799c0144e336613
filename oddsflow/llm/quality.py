"""A byte-level convolutional network that tells well-written text from junk.

A text is cut into overlapping chunks, each two neighbouring half chunks.  Learned filters run
over the bytes; a filter's strongest answer within a chunk is kept.  A small layer turns these
into evidence per chunk, the strongest evidence of all chunks is kept, and a last layer combines
it into one probability.  Every byte of the text is seen, whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.text_bytes import slices, utf8

HALF = 128  # bytes in half a chunk
WIDTH, STRIDE = 8, 2  # bytes that a filter sees, and its step
SIZE, FILTERS, HIDDEN = 8, 24, 16  # of a byte's vector; filters; kinds of evidence


def half_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as rows of ``HALF`` bytes, padded with zeros, and the rows of each text.

    A row of zeros follows each text, so that no filter sees the next one.
    """
    lengths = np.diff(offsets)
    rows = np.maximum((lengths + WIDTH + HALF - 1) // HALF, 2)
    starts = np.cumsum(rows + 1) - rows - 1
    padded = np.zeros((int((rows + 1).sum()) + 1) * HALF, np.uint8)
    padded[np.arange(len(data)) + np.repeat(starts * HALF - offsets[:-1], lengths)] = data
    return padded, rows


class QualityNetwork:
    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"bytes": normal(256, SIZE) * 16, "filters": normal(WIDTH * SIZE, FILTERS), "shift": np.zeros(FILTERS, np.float32),
                        "evidence": normal(FILTERS, HIDDEN), "evidence_shift": np.zeros(HIDDEN, np.float32),
                        "last": normal(HIDDEN, 1), "last_shift": np.zeros(1, np.float32)}

    def _filtered(self, padded: np.ndarray) -> np.ndarray:
        """Answers of all filters, ``(half chunks, places, filters)``."""
        w = self.weights
        places = (len(padded) - HALF) // STRIDE
        vectors = w["bytes"][padded].reshape(-1, STRIDE * SIZE)
        parts = w["filters"].reshape(WIDTH // STRIDE, STRIDE * SIZE, FILTERS)
        out = vectors[:places] @ parts[0]
        for i in range(1, len(parts)):
            out += vectors[i:i + places] @ parts[i]
        return out.reshape(-1, HALF // STRIDE, FILTERS)

    def _forward(self, padded: np.ndarray, rows: np.ndarray, answers: np.ndarray):
        w = self.weights
        chunks = np.maximum(answers[:-1], answers[1:])
        ends = np.cumsum(rows + 1) - 1
        inside = np.ones(len(answers), bool)
        inside[ends - 1] = inside[ends] = False  # the last half chunk of a text and the zeros begin no chunk
        chunks = chunks[inside[:-1]]
        active = np.maximum(chunks + w["shift"], 0)
        evidence = active @ w["evidence"] + w["evidence_shift"]
        first = np.cumsum(rows - 1) - (rows - 1)
        strongest = np.maximum(np.maximum.reduceat(evidence, first, axis=0), 0)
        logit = (strongest @ w["last"] + w["last_shift"])[:, 0]
        return inside, active, evidence, strongest, first, logit

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        padded, rows = half_chunks(data, offsets)
        logit = self._forward(padded, rows, self._filtered(padded).max(axis=1))[-1]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -50, 50)))

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss.  Only the strongest places carry a gradient, so few windows are revisited."""
        w = self.weights
        padded, rows = half_chunks(data, offsets)
        filtered = self._filtered(padded)
        answers, best = filtered.max(axis=1), filtered.argmax(axis=1)
        inside, active, evidence, strongest, first, logit = self._forward(padded, rows, answers)
        error = ((1 / (1 + np.exp(-logit)) - labels) * importance / len(labels)).astype(np.float32)[:, None]
        grad = {"last": strongest.T @ error, "last_shift": error.sum(axis=0)}
        back = (error @ w["last"].T) * (strongest > 0)
        text = np.repeat(np.arange(len(rows)), rows - 1)
        winner = (evidence == strongest[text]) & (strongest[text] > 0)
        d_evidence = np.where(winner, back[text], 0).astype(np.float32)
        grad |= {"evidence": active.T @ d_evidence, "evidence_shift": d_evidence.sum(axis=0)}
        d_active = (d_evidence @ w["evidence"].T) * (active > 0)
        grad["shift"] = d_active.sum(axis=0)
        chunk, which = np.nonzero(d_active)
        half = np.flatnonzero(inside)[chunk]
        half = half + (answers[half + 1, which] > answers[half, which])
        place = half * HALF + best[half, which] * STRIDE
        window = padded[place[:, None] + np.arange(WIDTH)]
        amount = d_active[chunk, which]
        d_filters = np.zeros((FILTERS, WIDTH * SIZE), np.float32)
        seen = w["bytes"][window].reshape(len(place), -1)
        d_bytes = np.zeros((256, SIZE), np.float32)
        for f in range(FILTERS):
            own = which == f
            d_filters[f] = amount[own] @ seen[own]
        into = amount[:, None] * w["filters"].T[which]
        flat = into.reshape(-1, SIZE)
        for i in range(SIZE):
            d_bytes[:, i] = np.bincount(window.ravel(), flat[:, i], 256)
        return grad | {"filters": d_filters.T, "bytes": d_bytes}


def fit_quality(rows: list, steps: int = 400, batch: int = 32, rate: float = 0.004, seed: int = 5) -> QualityNetwork:
    """A network from ``(text, label)`` rows, label 1 for good; both labels weigh the same.  By Adam."""
    network = QualityNetwork(seed)
    if not rows:
        return network
    texts, labels = [r["text"] for r in rows], np.array([r["label"] for r in rows], np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    draw = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        some = order[(step - 1) * batch:step * batch]
        data, offsets = utf8(pa.array([texts[i] for i in some], pa.string()))
        for k, g in network.gradients(data, offsets, labels[some], importance[some]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            network.weights[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step))
                                   / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def score_quality(documents: DataFrame, network: QualityNetwork, name: str = "quality") -> DataFrame:
    """Add ``name``, a double from 0 to 1: how likely the whole text is good.

    Null and empty texts are scored as texts without bytes.  A column ``name`` is replaced; an empty
    table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(text: pa.Array) -> pa.Array:
        data, offsets = utf8(text)
        parts = [shared.value.score(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in slices(offsets, 1 << 19)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return documents.withColumn(name, F.arrow_udf(score, "double")("text"))
