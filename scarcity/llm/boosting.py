"""Small gradient-boosted trees for tables of a few thousand rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Each tree asks the same ``depth`` questions (feature > limit) on all of its
    paths, so a table is scored without branching."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        places = 1 << np.arange(self.features.shape[1])
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            total += leaves[(rows[:, features] > limits) @ places]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, truth: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3) -> Trees:
    """Boost logistic loss; each question is the one that lowers it most over all paths."""
    cuts = [(f, cut) for f in range(rows.shape[1]) for cut in np.unique(rows[:, f])[:-1][:32]]
    answers = np.stack([rows[:, f] > cut for f, cut in cuts])
    share = truth.mean()
    start = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    total, made = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = truth - chance, chance * (1 - chance)
        path, asked = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            gains = []
            for answer in answers:
                split = path + (answer << level)
                g, h = (np.bincount(split, x, 1 << depth) for x in (slope, weight))
                gains.append((g**2 / (h + 1)).sum())
            best = int(np.argmax(gains))
            asked.append(cuts[best])
            path = path + (answers[best] << level)
        leaves = rate * np.bincount(path, slope, 1 << depth) / (np.bincount(path, weight, 1 << depth) + 1)
        total += leaves[path]
        made.append((asked, leaves))
    return Trees(
        start,
        np.array([[f for f, _ in asked] for asked, _ in made]),
        np.array([[cut for _, cut in asked] for asked, _ in made]),
        np.array([leaves for _, leaves in made]),
    )
