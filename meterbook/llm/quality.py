"""Document quality: a generalised additive model with pairwise interactions.

The model is a lookup table per text feature plus a few tables over feature
pairs.  Shallow trees, boosted over the features in turn, fill the tables; a
document's score is the sum of one cell from each table, so scoring is one
vectorised addition per table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "mean_word_length", "distinct_words", "repeated_neighbours", "upper_case",
    "digits", "sentence_marks", "other_marks", "non_ascii", "line_breaks",
)
_BYTE = np.arange(256)
_UPPER = ((_BYTE >= 65) & (_BYTE <= 90)).astype(float)
_LETTER = _UPPER + ((_BYTE >= 97) & (_BYTE <= 122))
_DIGIT = ((_BYTE >= 48) & (_BYTE <= 57)).astype(float)
_SENTENCE = np.isin(_BYTE, list(b".,;:?'-\"()")).astype(float)
_OTHER = ((_BYTE > 32) & (_BYTE < 127) & (_LETTER + _DIGIT + _SENTENCE == 0)).astype(float)
_CLASSES = np.stack([_UPPER, _LETTER, _DIGIT, _SENTENCE, _OTHER, (_BYTE >= 128).astype(float), (_BYTE == 10).astype(float)], axis=1)


def text_features(text: bytes | None) -> list[float]:
    """The features of one whole UTF-8 text; an empty or missing text has zeros throughout."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    upper, letters, digits, sentence, other, wide, breaks = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    seen = digits + letters + sentence + other + wide
    return [
        math.log1p(n), seen / n, len(set(words)) / math.sqrt(n), sum(map(eq, words, words[1:])) / n, upper / max(letters, 1),
        digits / seen, sentence / seen, other / seen, wide / seen, breaks / n,
    ]


def _boosted_step(g: np.ndarray, h: np.ndarray, depth: int = 2, ridge: float = 2.0) -> np.ndarray:
    """A shallow tree over ordered bins, fitted to gradient and curvature sums; one value per bin."""
    out = np.full(len(g), -g.sum() / (h.sum() + ridge))
    if depth and len(g) > 1:
        gl, hl = g.cumsum()[:-1], h.cumsum()[:-1]
        gain = gl**2 / (hl + ridge) + (g.sum() - gl) ** 2 / (h.sum() - hl + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + ridge) + 1e-9:
            out[:cut], out[cut:] = _boosted_step(g[:cut], h[:cut], depth - 1), _boosted_step(g[cut:], h[cut:], depth - 1)
    return out


def _quadrant_step(g: np.ndarray, h: np.ndarray, ridge: float = 2.0) -> tuple[float, np.ndarray]:
    """The best cut of a two-feature grid into four blocks: its gain, and one value per cell."""
    gc, hc = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    blocks = [(a[:-1, :-1], a[:-1, -1:] - a[:-1, :-1], a[-1:, :-1] - a[:-1, :-1], a[-1, -1] - a[:-1, -1:] - a[-1:, :-1] + a[:-1, :-1]) for a in (gc, hc)]
    gain = sum(x**2 / (y + ridge) for x, y in zip(*blocks, strict=True))
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    out = np.empty_like(g)
    for k, where in enumerate((np.s_[: i + 1, : j + 1], np.s_[: i + 1, j + 1 :], np.s_[i + 1 :, : j + 1], np.s_[i + 1 :, j + 1 :])):
        out[where] = -blocks[0][k][i, j] / (blocks[1][k][i, j] + ridge)
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and binned feature pairs, summed on the log-odds scale."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        z = np.full(len(x), self.intercept)
        for table, b in zip(self.tables, bins, strict=True):
            z += table[b]
        for (i, j), table in self.pairs.items():
            z += table[bins[i] // self.coarse, bins[j] // self.coarse]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, max_bins: int = 64, n_pairs: int = 5) -> AdditiveModel:
        """Boost one feature after another, then the pairs that explain most of what is left.

        With labels of one class only, or none, the score is the smoothed share of label 1.
        """
        share = (y.sum() + 1) / (len(y) + 2)
        model = cls(intercept=float(np.log(share / (1 - share))))
        if len(np.unique(y)) < 2:
            return model
        model.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, max_bins + 1)[1:-1])) for f in range(x.shape[1])]
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        bins, z = model.bins(x), np.full(len(y), model.intercept)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-z))
            return p - y, p * (1 - p)

        for _ in range(rounds):
            for table, b in zip(model.tables, bins, strict=True):
                g, h = slopes()
                step = rate * _boosted_step(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))
                table += step
                z += step[b]

        rough = [b // model.coarse for b in bins]
        width = [(len(t) - 1) // model.coarse + 1 for t in model.tables]

        def grid(i: int, j: int) -> tuple[float, np.ndarray]:
            cell, shape = rough[i] * width[j] + rough[j], (width[i], width[j])
            return _quadrant_step(*(np.bincount(cell, s, width[i] * width[j]).reshape(shape) for s in slopes()))

        pairs = [(i, j) for i in range(len(width)) for j in range(i) if width[i] > 1 and width[j] > 1]
        for pair in sorted(pairs, key=lambda p: -grid(*p)[0])[:n_pairs]:
            model.pairs[pair] = np.zeros((width[pair[0]], width[pair[1]]))
        for _ in range(rounds // 3):
            for (i, j), table in model.pairs.items():
                step = rate * grid(i, j)[1]
                table += step
                z += step[rough[i], rough[j]]
        return model


def _with_features(docs: DataFrame, keep: list[str], then) -> DataFrame:
    """Run ``then(features)`` over the texts of ``docs``; returns ``keep`` and its double column ``score`` or features."""
    rows = docs.select(*keep, F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_features(t.as_py()) for t in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), then(x)], names=[*keep, "out"])

    kind = "array<double>" if then is _as_lists else "double"
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), f"out {kind}"])
    return rows.mapInArrow(run, schema)


def _as_lists(x: np.ndarray) -> pa.Array:
    return pa.array(list(x), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> AdditiveModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``training_rows`` labelled documents are used, chosen by a hash of
    their id, so the driver holds that many feature rows at most.  Labels that
    are null or neither 0 nor 1 are ignored.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(training_rows)
    # The limit above bounds the broadcast side.
    rows = _with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["y"], _as_lists).toArrow()
    x = np.array(rows.column("out").to_pylist()).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, rows.column("y").to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document and ``score``, the probability that it is of good quality.

    Only the text decides; a null text scores as an empty one.
    """
    return _with_features(docs, keep, lambda x: pa.array(model.score(x))).withColumnRenamed("out", "score")
