"""Quality scores learned from preference pairs (Bradley-Terry).

Labelled documents give pairs of one better and one worse text.  The model says
that the better one wins with probability sigmoid(score(better) - score(worse)),
so its weights are fitted by logistic loss on feature differences.  Features are
numbers describing the writing, cut into quantile bins, so a measure may count
against a text both when too high and when too low.  The cutoff between good
and bad is the quantile of the labelled scores that separates them best.

The fit uses at most ``max_labelled`` labelled rows, picked by a hash of the
id; every document is scored from its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text_features import FEATURES, describe

BLOCK_PAIRS = 2_000  # pairs whose bins are laid out at a time, which bounds the driver's memory


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature, a weight per bin, and the score cutoff."""

    edges: list[np.ndarray]
    weights: np.ndarray
    cutoff: float
    scale: float

    def raw_score(self, features: np.ndarray) -> np.ndarray:
        return self.weights[_bins(features, self.edges)].sum(1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = np.clip((self.raw_score(features) - self.cutoff) * self.scale, -40, 40)
        return 1 / (1 + np.exp(-margin))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """For every feature the number of the bin that its value lies in; each feature has numbers of its own."""
    found = np.zeros(features.shape, np.int32)
    first = 0
    for i, cuts in enumerate(edges):
        found[:, i] = first + np.searchsorted(cuts, features[:, i], "right")
        first += len(cuts) + 1
    return found


def _indicators(bins: np.ndarray, size: int) -> np.ndarray:
    """A row per text with 1 in each of its bins."""
    out = np.zeros((len(bins), size))
    out[np.arange(len(bins))[:, None], bins] = 1
    return out


def fit_preferences(
    features: np.ndarray,
    good: np.ndarray,
    pairs: int = 60_000,
    bins: int = 12,
    ridge: float = 1.0,
    seed: int = 7,
) -> QualityModel:
    """Fit by Newton's method on ``pairs`` random (good, bad) pairs.

    Without both kinds of label there is no preference to learn; the model then
    gives every text 0.5 or more (nothing is rejected).
    """
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in features.T] if len(features) else [
        np.zeros(0) for _ in FEATURES
    ]
    size = sum(len(cuts) + 1 for cuts in edges)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return QualityModel(edges, np.zeros(size), 0.0, 1.0)
    bins = _bins(features, edges)
    draw = np.random.default_rng(seed)
    winners, losers = draw.choice(better, pairs), draw.choice(worse, pairs)
    weights = np.zeros(size)
    for _ in range(12):
        gradient, curvature = -ridge * weights, ridge * np.eye(size)
        for first in range(0, pairs, BLOCK_PAIRS):
            block = slice(first, first + BLOCK_PAIRS)
            difference = _indicators(bins[winners[block]], size) - _indicators(bins[losers[block]], size)
            lost = 1 / (1 + np.exp(np.clip(difference @ weights, -40, 40)))
            gradient += difference.T @ lost
            curvature += (difference * (lost * (1 - lost))[:, None]).T @ difference
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    scores = weights[bins].sum(1)
    return QualityModel(edges, weights, *_cutoff(scores, good))


def _cutoff(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The score quantile with the fewest errors, and a scale for the margin."""
    grid = np.unique(np.quantile(scores, np.linspace(0, 1, 1001)))
    middles = (grid[1:] + grid[:-1]) / 2 if len(grid) > 1 else grid
    sorted_good, sorted_bad = np.sort(scores[good]), np.sort(scores[~good])
    errors = np.searchsorted(sorted_good, middles) + len(sorted_bad) - np.searchsorted(sorted_bad, middles)
    best = np.flatnonzero(errors == errors.min())
    return float(middles[best[len(best) // 2]]), 1.0


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Learn from the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) that name a document."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", (F.col("quality") == 1).alias("good"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    rows = (
        docs.select("doc_id", "text")
        # At most ``max_labelled`` ids: broadcasting them leaves the texts where they are.
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .limit(max_labelled)
        .select("good", _features_udf()(F.col("text")).alias("features"))
        .toArrow()
        .combine_chunks()
    )
    features = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit_preferences(features, rows["good"].to_numpy().astype(bool))


def _features_udf():
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t) for t in texts])

    return features


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability-like score of each text, 0.5 at the cutoff (higher is better)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([describe(t) for t in texts], np.float64).reshape(-1, len(FEATURES))
            yield pd.Series(model.probability(features))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score below the cutoff."""
    return docs.where(quality_score(learn_quality(docs, labels), F.col("text")) >= 0.5)
