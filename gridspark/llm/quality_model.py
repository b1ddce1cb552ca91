"""Quality classifier learned from trusted texts and unlabelled ones.

A small neural network minimises the non-negative unbiased risk of positive-unlabelled
learning: good texts are known, bad ones are not, and the share of good texts among the
unlabelled is estimated first.  Its inputs are shares of character kinds and measures of
repetition, taken from whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "\t\x0b\x0c", ".,;:",
          "!", "?", "#*$%&", "|<>{}[]\\/=+~^`_@", "'\"()-")
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _i, _marks in enumerate(_KINDS):
    _KIND_OF[list(_marks.encode())] = _i
FEATURES = len(_KINDS) + 5


def features(texts: pd.Series) -> np.ndarray:
    """One row of measures per text; null and empty texts have zeros."""
    squeeze = zstandard.ZstdCompressor(level=1)
    out = np.zeros((len(texts), FEATURES))
    for row, text in zip(out, texts):
        if not text:
            continue
        data = text.encode("utf-8", "replace")
        words = text.split()
        row[:len(_KINDS) + 1] = np.sqrt(np.bincount(_KIND_OF[np.frombuffer(data, np.uint8)], minlength=len(_KINDS) + 1) / len(data))
        row[-4] = np.log1p(len(words)) / 10
        row[-3] = len(squeeze.compress(data)) / (len(data) + 20)
        row[-2] = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
        row[-1] = len(data) / max(1, len(words)) / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward(self.layers, (x - self.mean) / self.scale)[0])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w, b, v, c = layers
    hidden = np.tanh(x @ w + b)
    return hidden @ v + c[0], hidden


def _descend(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int, seed: int) -> tuple[np.ndarray, ...]:
    """Adam on the non-negative risk; without a prior, on plain separation of good from unlabelled."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, 0.3, (good.shape[1], 24)), np.zeros(24), rng.normal(0, 0.3, 24), np.zeros(1)]
    first, second = ([np.zeros_like(p) for p in layers] for _ in range(2))
    for step in range(1, steps + 1):
        p = good[rng.integers(0, len(good), 512)]
        u = unlabelled[rng.integers(0, len(unlabelled), 512)]
        x = np.r_[p, u]
        z, hidden = _forward(tuple(layers), x)
        up, down = -_sigmoid(-z) / 512, _sigmoid(z) / 512  # slopes of the losses as good and as bad
        if prior is None:
            slope = np.r_[up[:512], down[512:]]
        else:
            bad_risk = np.log1p(np.exp(np.clip(z[512:], -30, 30))).mean() - prior * np.log1p(np.exp(np.clip(z[:512], -30, 30))).mean()
            bad = np.r_[-prior * down[:512], down[512:]]
            slope = np.r_[prior * up[:512], np.zeros(512)] + bad if bad_risk >= 0 else -bad
        back = np.outer(slope, layers[2]) * (1 - hidden ** 2)
        for i, g in enumerate((x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True))):
            g = g + 1e-4 * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.005 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores that tell the two samples apart.

    Above any score lie at least as many unlabelled texts as the good ones among them, so the
    least quotient of both shares bounds the prior; margins allow for small samples.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.9, 60))
    margin = 1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled))
    of_good, of_all = ((s[:, None] >= cuts).mean(0) for s in (good, unlabelled))
    return float(np.clip(((of_all + margin / 2) / np.maximum(of_good, 1e-9)).min(), 0.05, 0.95))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 3000, seed: int = 7) -> QualityModel:
    """Learn from feature rows.  ``prior``, the share of good texts among the unlabelled, is estimated unless known.
    Without good or unlabelled texts every score is 0.5."""
    width = FEATURES
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 0.5)
    both = np.r_[good, unlabelled]
    mean, scale = both.mean(0), both.std(0) + 1e-3
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    if prior is None:
        apart = _descend(good[::2], unlabelled[::2], None, steps // 3, seed)
        prior = estimate_prior(_forward(apart, good[1::2])[0], _forward(apart, unlabelled[1::2])[0]) if len(good) > 1 < len(unlabelled) else 0.5
    return QualityModel(mean, scale, _descend(good, unlabelled, prior, steps, seed), prior)


def fit_samples(good: np.ndarray, bad: np.ndarray, unlabelled: np.ndarray, least: int = 200) -> QualityModel:
    """Fit on good and unlabelled texts.  With fewer than ``least`` unlabelled ones, known bad texts and as many good
    ones take their place, half of which are then good."""
    if len(unlabelled) >= least or not len(bad) or not len(good):
        return fit(good, unlabelled)
    mixed = good[np.random.default_rng(3).integers(0, len(good), len(bad))]
    return fit(good, np.r_[bad, mixed], prior=0.5)


def feature_rows(texts: DataFrame) -> np.ndarray:
    """Features of the column ``text`` of a bounded sample, computed by the executors."""
    measured = F.pandas_udf(lambda s: pd.Series(list(features(s))), "array<double>")
    rows = texts.select(measured(F.col("text")).alias("x")).toPandas()["x"]
    return np.array(rows.tolist(), dtype=float).reshape(-1, FEATURES)


def score_column(model: QualityModel, text: Column) -> Column:
    """Score of each whole text, 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(features(texts)), dtype="float64")

    return scored(text)
