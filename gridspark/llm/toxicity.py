"""Toxicity by telling word beginnings, learned from labelled texts.

Insults recur as whole words in some languages; in those that inflect or compound only
their beginnings do.  Training finds the beginnings that are surely likelier in toxic texts,
in all languages at once, without being told which text is in which.  Texts are weighed in
overlapping stretches, and the heaviest counts, so an insult is found however long the text
around it.  The share of toxic training texts among those of that weight is the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import free_name

#: Words remembered per worker with their weight; a full memory starts afresh.
REMEMBERED = 150_000
#: Weight of telling words from which texts are treated alike.
MOST_WEIGHT = 12
#: Words of a stretch; the next one begins half of them later.
STRETCH = 200
#: Letters of the word beginnings that are looked at.
_LENGTHS = range(4, 9)
#: Parts for cross-validation, and the bounds of certainty that are tried.
_PARTS, _BOUNDS = 3, tuple(k / 4 for k in range(2, 21))
_EDGES = ".,;:!?\"'()[]{}*_-"


@dataclass(frozen=True)
class ToxicityModel:
    """The telling word beginnings with their weights, what an ordinary word weighs on average, and the score by weight."""

    beginnings: dict[str, float]
    chance: float
    scores: tuple[float, ...]


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation at their ends."""
    return [w for x in (text or "").lower().split() if (w := x.strip(_EDGES))]


def _terms(word: str) -> set[str]:
    """The word's beginnings of several lengths; a short word counts with its end."""
    return {(word + " ")[:k] for k in _LENGTHS}


class TellingWords(dict):
    """Weight of a word's most telling beginning, 0 without one, found when first asked for."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._beginnings = model.beginnings

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = max(self._beginnings.get(x, 0.0) for x in _terms(word))
        return found


def _strengths(seen: list[Counter], texts: list[int], support: int) -> dict[str, float]:
    """How much likelier a term is in toxic texts: a lower bound of the logarithm of the ratio, so that
    the same ratio counts for less where it rests on few texts."""
    return {x: math.log((n / texts[1]) / ((seen[0][x] + 0.5) / texts[0])) - 2 * math.sqrt(1 / n + 1 / (seen[0][x] + 0.5))
            for x, n in seen[1].items() if n >= support}


def _left_out_strengths(words: list[list[str]], labels: np.ndarray, seen: list[list[Counter]], support: int) -> list[np.ndarray]:
    """For each text the strongest term of each word, judged by the parts that the text is not in."""
    found: list[np.ndarray] = [np.empty(0)] * len(words)
    for part in range(_PARTS):
        others = [p for p in range(_PARTS) if p != part]
        sides = [sum((seen[p][side] for p in others), Counter()) for side in (0, 1)]
        at = np.arange(len(words)) % _PARTS != part
        strengths = _strengths(sides, [max(1, int((at & (labels == side)).sum())) for side in (0, 1)], support)
        known: dict[str, float] = {}
        for i in range(part, len(words), _PARTS):
            for w in words[i]:
                if w not in known:
                    known[w] = max(strengths.get(x, -np.inf) for x in _terms(w))
            found[i] = np.array([known[w] for w in words[i]], dtype=float)
    return found


def fit(texts: list[str], toxic: list[int], support: int = 4) -> ToxicityModel:
    """Find the beginnings that at least ``support`` toxic texts share and that are surely rarer in
    ordinary ones, and calibrate the score.

    How sure is sure enough, and the score by weight, come from cross-validation: each text is
    judged by beginnings found without it.
    Without texts of either class every text scores the share of toxic ones (or 0).
    """
    words = [words_of(t) for t in texts]
    labels = np.asarray(toxic, dtype=int)
    base = float(labels.mean()) if len(labels) else 0.0
    if not 0 < base < 1:
        return ToxicityModel({}, 0.0, (base,) * (MOST_WEIGHT + 1))
    seen = [[Counter(), Counter()] for _ in range(_PARTS)]
    for i, (ws, y) in enumerate(zip(words, labels)):
        seen[i % _PARTS][y].update(set().union(*map(_terms, set(ws))))
    left_out = _left_out_strengths(words, labels, seen, support)
    usual_ones = np.concatenate([d for d, y in zip(left_out, labels) if not y])
    best = None
    for bound in _BOUNDS:
        chance = float(usual_ones[usual_ones >= bound].sum() / max(1, len(usual_ones)))
        weights = np.array([_weight(np.where(d >= bound, d, 0.0), chance) for d in left_out])
        scores = _scores(weights, labels, base)
        p = np.clip(np.array(scores)[weights], 1e-6, 1 - 1e-6)
        loss = -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))
        if best is None or loss < best[0]:
            best = loss, bound, chance, scores
    _, bound, chance, scores = best
    sides = [sum((part[side] for part in seen), Counter()) for side in (0, 1)]
    strengths = _strengths(sides, [int((labels == side).sum()) for side in (0, 1)], support)
    return ToxicityModel({x: g for x, g in strengths.items() if g >= bound}, chance, scores)


def _weight(telling: np.ndarray, chance: float) -> int:
    """Weight of the telling words in the heaviest stretch, beyond three times what chance gives so many words."""
    sums = np.concatenate([[0.0], np.cumsum(telling)])
    starts = np.arange(0, max(1, len(telling) - STRETCH // 2), STRETCH // 2)
    ends = np.minimum(starts + STRETCH, len(telling))
    return min(MOST_WEIGHT, max(0, math.ceil((sums[ends] - sums[starts] - 3 * chance * (ends - starts)).max() - 1e-9)))


def _scores(weights: np.ndarray, labels: np.ndarray, base: float) -> tuple[float, ...]:
    """Share of toxic texts by weight of telling words, smoothed and never falling."""
    seen = np.bincount(weights, minlength=MOST_WEIGHT + 1)
    bad = np.bincount(weights, weights=labels, minlength=MOST_WEIGHT + 1)
    return tuple(np.maximum.accumulate((bad + 2 * base) / (seen + 2)).tolist())


def score_column(model: ToxicityModel, text: Column) -> Column:
    """Score of each text, 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        telling = TellingWords(model)
        for texts in batches:
            scores = []
            for words in map(words_of, texts):
                weight = _weight(np.fromiter((telling[w] for w in words), float, len(words)), model.chance)
                scores.append(model.scores[weight])
            yield pd.Series(scores, dtype="float64")

    return scored(text)


def fit_rows(labelled: DataFrame, most: int = 6000) -> ToxicityModel:
    """Fit on (doc_id, text, toxic), of which at most ``most`` rows, in order of a hash of the id, come to the driver."""
    rows = labelled.where(F.col("toxic").isNotNull()).select("doc_id", "text", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = rows.toPandas()
    return fit(found["text"].tolist(), found["toxic"].astype(int).tolist())


def judge(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold``) for every row of (doc_id, text)."""
    return documents.select("doc_id", score_column(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_clean(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows scored below ``threshold``, with their columns unchanged."""
    name = free_name(documents, "toxicity")
    return documents.withColumn(name, score_column(model, F.col("text"))).where(F.col(name) < threshold).drop(name)
