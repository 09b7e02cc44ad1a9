"""Gradient-boosted trees fitted on a table of label counts and applied as a SQL expression.

When features take few values each, all training rows collapse into one count per
combination.  That table has a fixed largest size, so trees can be fitted to every row of
a corpus without sampling, and scoring is plain arithmetic in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Tree = float | tuple[int, float, "Tree", "Tree"]


def _grow(x: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> Tree:
    """A tree that lowers the loss most, given each row's gradient and curvature; nodes are (feature, cut, below, rest)."""
    best, whole = (1e-6, None), g.sum() ** 2 / (h.sum() + ridge)
    for f in range(x.shape[1] if depth else 0):
        values, row = np.unique(x[:, f], return_inverse=True)
        gs, hs = np.cumsum(np.bincount(row, g))[:-1], np.cumsum(np.bincount(row, h))[:-1]
        gain = gs**2 / (hs + ridge) + (g.sum() - gs) ** 2 / (h.sum() - hs + ridge) - whole
        if len(gain) and gain.max() > best[0]:
            k = int(gain.argmax())
            best = (gain[k], (f, float(values[k] + values[k + 1]) / 2))
    if best[1] is None:
        return float(-g.sum() / (h.sum() + ridge))
    f, cut = best[1]
    low = x[:, f] < cut
    return (f, cut, _grow(x[low], g[low], h[low], depth - 1, ridge), _grow(x[~low], g[~low], h[~low], depth - 1, ridge))


def _value(tree: Tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, cut, below, rest = tree
    return np.where(x[:, f] < cut, _value(below, x), _value(rest, x))


def boost(x: np.ndarray, yes: np.ndarray, no: np.ndarray, rounds: int = 20, depth: int = 3, rate: float = 0.4) -> list[Tree]:
    """Trees whose summed values, times ``rate``, are the log odds of a positive label."""
    score, trees = np.zeros(len(x)), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        trees.append(_grow(x, (yes + no) * p - yes, (yes + no) * p * (1 - p), depth, 1.0))
        score += rate * _value(trees[-1], x)
    return trees


def total(trees: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    return np.sum([_value(t, x) for t in trees], axis=0)


def sql_total(trees: Sequence[Tree], features: Sequence[Column]) -> Column:
    """The same sum as a column."""

    def column(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        f, cut, below, rest = tree
        return F.when(features[f] < cut, column(below)).otherwise(column(rest))

    out = F.lit(0.0)
    for tree in trees:
        out = out + column(tree)
    return out
