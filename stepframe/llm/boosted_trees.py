"""Gradient-boosted trees for few features: fitted in numpy on a bounded sample, applied as a column expression."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """Values of ``feature`` up to ``limit`` go to ``low``, others to ``high``; both are splits or leaf scores."""

    feature: str
    limit: float
    low: Split | float
    high: Split | float


def _grow(data: np.ndarray, names: list[str], slope: np.ndarray, bend: np.ndarray, depth: int, rate: float) -> Split | float:
    """The split with the largest second-order gain, and below it the next ones. Leaves are shrunk Newton steps."""
    worth = lambda g, h: g * g / (h + 1)
    best = (1e-6, 0, 0.0)
    for k in range(data.shape[1] if depth else 0):
        for limit in np.unique(data[:, k])[:-1]:
            low = data[:, k] <= limit
            g, h = slope[low].sum(), bend[low].sum()
            gain = worth(g, h) + worth(slope.sum() - g, bend.sum() - h) - worth(slope.sum(), bend.sum())
            best = max(best, (gain, k, float(limit)))
    if best[0] <= 1e-6:
        return float(rate * slope.sum() / (bend.sum() + 1))
    _, k, limit = best
    low = data[:, k] <= limit
    return Split(names[k], limit, *(_grow(data[x], names, slope[x], bend[x], depth - 1, rate) for x in (low, ~low)))


def _values(tree: Split | float, data: np.ndarray, names: list[str]) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(data), tree)
    return np.where(data[:, names.index(tree.feature)] <= tree.limit, _values(tree.low, data, names), _values(tree.high, data, names))


def fit(data: np.ndarray, names: list[str], labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3) -> list[Split | float]:
    """Trees whose summed values are the log-odds of label 1."""
    score, grown = np.zeros(len(data)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        grown.append(_grow(data, names, labels - chance, chance * (1 - chance), depth, rate))
        score += _values(grown[-1], data, names)
    return grown


def scores(trees: list[Split | float], data: np.ndarray, names: list[str]) -> np.ndarray:
    return sum((_values(t, data, names) for t in trees), np.zeros(len(data)))


def score_column(trees: list[Split | float], features: dict[str, Column]) -> Column:
    """The summed values of the trees as a native expression over the feature columns."""

    def of(tree: Split | float) -> Column:
        if not isinstance(tree, Split):
            return F.lit(float(tree))
        return F.when(features[tree.feature] <= tree.limit, of(tree.low)).otherwise(of(tree.high))

    return reduce(lambda a, b: a + b, map(of, trees), F.lit(0.0))
