"""Gradient-boosted trees for small feature tables, in numpy.

Every level of a tree asks one question of all rows, so a tree of depth d is d questions and 2^d
leaf values, and scoring is a few array operations whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Log-odds of a positive row: a start value plus one leaf value per tree."""
    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for columns, limits, leaves in self.trees:
            total += leaves[(rows[:, columns] > limits) @ (1 << np.arange(len(columns)))]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, positive: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3,
              limits_per_column: int = 24, smoothing: float = 2.0) -> BoostedTrees:
    """Fit to ``rows`` with logistic loss; ``smoothing`` shrinks leaves that hold few rows."""
    share = np.clip(positive.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, limits_per_column + 2)[1:-1])) for c in rows.T]
    bins = [np.searchsorted(edge, c, side="left") for edge, c in zip(limits, rows.T)]
    total = np.full(len(rows), model.start)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = positive - chance, chance * (1 - chance)
        leaf, questions = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for column, (edge, place) in enumerate(zip(limits, bins)):
                width, leaves = len(edge) + 1, 1 << level
                cells = leaf * width + place
                s = np.bincount(cells, slope, leaves * width).reshape(leaves, width).cumsum(1)
                b = np.bincount(cells, bend, leaves * width).reshape(leaves, width).cumsum(1)
                low = s[:, :-1] ** 2 / (b[:, :-1] + smoothing)
                high = (s[:, -1:] - s[:, :-1]) ** 2 / (b[:, -1:] - b[:, :-1] + smoothing)
                gain = (low + high).sum(0)
                if len(gain) and gain.max() > best[0]:
                    best = (float(gain.max()), column, int(gain.argmax()))
            _, column, place = best
            questions.append((column, limits[column][place]))
            leaf += (bins[column] > place).astype(np.int64) << level
        values = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + smoothing)
        model.trees.append((np.array([c for c, _ in questions]), np.array([v for _, v in questions]), values))
        total += values[leaf]
    return model


def precise_threshold(chances: np.ndarray, positive: np.ndarray, precision: float) -> float:
    """The lowest threshold that selects rows of which ``precision`` or more are positive.

    It lies halfway to the next row's chance, so that rows unlike both sides are split evenly.
    Above 1, which selects nothing, where no threshold reaches the precision.
    """
    order = np.argsort(-chances, kind="stable")
    ranked = np.append(chances[order], 0.0)
    right = np.cumsum(positive[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero((right >= precision) & (ranked[1:] != ranked[:-1]))
    return float(ranked[good[-1]:good[-1] + 2].mean()) if len(good) else 2.0
