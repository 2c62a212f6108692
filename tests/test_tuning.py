"""The search for boosted-tree settings: ranges, reruns, and learning from earlier rounds."""

import math

import numpy as np

from alertcast.operators.search import FIRST_ROUND, Settings, search, settings_at
from alertcast.plans import forecasting


def distance(settings: Settings, trees: float = 60, rate: float = 0.05) -> float:
    """A made-up loss that is lowest at the given number of trees and learning rate."""
    return abs(settings.n_estimators - trees) / 180 + abs(math.log(settings.learning_rate / rate)) / math.log(30)


def losses(**lowest):
    return lambda trials: {number: distance(settings, **lowest) for number, settings in trials}


def test_settings_cover_their_ranges():
    assert np.allclose(settings_at(np.zeros(4)), (20, 2, 0.01, 0.6))
    assert np.allclose(settings_at(np.ones(4)), (200, 8, 0.3, 1.0))


def test_reruns_are_equal_and_later_rounds_depend_on_results():
    one, other = search(losses(), 10, 42), search(losses(trees=190, rate=0.25), 10, 42)
    assert one == search(losses(), 10, 42)
    assert [t[1] for t in one[:FIRST_ROUND]] == [t[1] for t in other[:FIRST_ROUND]]
    assert all(a[1] != b[1] for a, b in zip(one[FIRST_ROUND:], other[FIRST_ROUND:], strict=True))


def test_later_rounds_are_better():
    found = np.array([[loss for *_, loss in search(losses(), 30, seed)] for seed in range(40)])
    assert found[:, 20:].mean() < 0.6 * found[:, :FIRST_ROUND].mean()


def test_failed_trials_do_not_stop_the_search():
    assert len(search(lambda trials: {number: math.inf for number, _ in trials}, 10, 1)) == 10
    assert len(search(losses(), 1, 1)) == 1


def test_tuning_on_the_matrix(spark, small_dir):
    trials = forecasting.tune_gbt(spark, small_dir, 5).orderBy("trial").collect()
    assert [t.trial for t in trials] == [1, 2, 3, 4, 5]
    assert [t.trial for t in trials if t.is_best] == [min(trials, key=lambda t: (t.mae, t.trial)).trial]
    assert all(math.isfinite(t.mae) for t in trials)
    assert trials == forecasting.tune_gbt(spark, small_dir, 5).orderBy("trial").collect()
