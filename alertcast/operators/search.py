"""Seeded search for boosted-tree settings that learns from earlier trials.

Trials come in rounds, so that those of a round can run side by side. The first
round is drawn evenly. For later ones the finished trials are parted into the best
third and the others; a density around each part is a mixture of normal curves and
an even share, per setting. Of several draws from the density of the good trials,
the one that is likeliest under it compared with the others is tried next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

FIRST_ROUND = 4
ROUND = 3
DRAWS = 24
WIDTH = 0.15


class Settings(NamedTuple):
    n_estimators: int
    max_depth: int
    learning_rate: float
    subsample: float


def settings_at(point: np.ndarray) -> Settings:
    """Settings at a point of the unit cube: trees 20..200, depth 2..8, rate 0.01..0.3 (log scale), subsample 0.6..1."""
    trees, depth, rate, share = (float(x) for x in point)
    return Settings(
        min(200, 20 + int(trees * 181)), min(8, 2 + int(depth * 7)),
        min(0.3, math.exp(math.log(0.01) + rate * math.log(30))), 0.6 + 0.4 * share,
    )


def _log_density(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Log density of each point, its settings taken as independent."""
    apart = (points[:, None, :] - centres[None, :, :]) / WIDTH
    curves = np.exp(-0.5 * apart**2).sum(axis=1) / (WIDTH * math.sqrt(2 * math.pi))
    return np.log((1 + curves) / (1 + len(centres))).sum(axis=1)


def _next_point(tried: np.ndarray, losses: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    order = np.argsort(losses, kind="stable")
    n_good = math.ceil(len(order) / 3)
    good, others = tried[order[:n_good]], tried[order[n_good:]]
    # As in the density, one share in n + 1 is even; draws beyond an edge are folded back.
    centres = rng.integers(0, n_good + 1, (DRAWS, tried.shape[1]))
    near = np.take_along_axis(good, np.minimum(centres, n_good - 1), axis=0) + rng.normal(0, WIDTH, centres.shape)
    folded = 1 - np.abs(1 - np.abs(near) % 2)
    draws = np.where(centres == n_good, rng.random(centres.shape), folded)
    return draws[np.argmax(_log_density(draws, good) - _log_density(draws, others))]


def search(evaluate: Callable[[list[tuple[int, Settings]]], dict[int, float]], n_trials: int, seed: int) -> list[tuple[int, Settings, float]]:
    """Trial number, settings and loss of every trial.

    ``evaluate`` gets the numbered settings of a round and returns their losses;
    infinity stands for a failed trial. Equal losses give equal trials on a rerun.
    """
    rng = np.random.default_rng(seed)
    points: list[np.ndarray] = []
    losses: list[float] = []
    while len(points) < n_trials:
        size = min(ROUND if points else FIRST_ROUND, n_trials - len(points))
        if losses:
            tried, known = np.array(points), np.array(losses)
            new = [_next_point(tried, known, rng) for _ in range(size)]
        else:
            new = list(rng.random((size, len(Settings._fields))))
        numbers = range(len(points) + 1, len(points) + size + 1)
        found = evaluate([(number, settings_at(point)) for number, point in zip(numbers, new, strict=True)])
        points += new
        losses += [found[number] for number in numbers]
    return [(k + 1, settings_at(point), loss) for k, (point, loss) in enumerate(zip(points, losses, strict=True))]


def best_trial(trials: Sequence[tuple[int, Settings, float]]) -> int:
    """Number of the trial with the lowest loss, the first of several."""
    return min(trials, key=lambda trial: (trial[2], trial[0]))[0]
