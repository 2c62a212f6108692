"""Seasonal autoregression (1,0,0)(1,0,0,season) without constant, by maximum likelihood.

The model is ``y[t] = a*y[t-1] + b*y[t-s] - a*b*y[t-s-1] + e[t]`` with normal errors.
Given the first s + 1 values, the likelihood is highest where the sum of squared
errors is lowest. That sum depends on the series only through ten sums of products of
lagged values, so Spark adds them up for all series in one grouped pass, and only ten
numbers per series are solved in Python. The solution is exact: for a fixed ``a``
the best ``b`` is a ratio of two quadratics, which leaves the roots of one polynomial.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from alertcast.operators import features as fe
from alertcast.session import ship_package

SEASON = 24
SOLUTION = ["ar", "seasonal_ar", "squared_errors"]
# Pairs of the four terms y[t], y[t-1], y[t-s], y[t-s-1], in the order of the moment array.
_PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]


def _candidates(g: np.ndarray) -> list[tuple[float, float]]:
    """Every (a, b) at which the squared errors may be lowest, b being the best for each a."""
    poly = np.polynomial.Polynomial
    own = poly([g[0, 0], -2 * g[0, 1], g[1, 1]])
    cross = poly([g[0, 2], -(g[0, 3] + g[1, 2]), g[1, 3]])
    seasonal = poly([g[2, 2], -2 * g[2, 3], g[3, 3]])
    slope = own.deriv() * seasonal**2 - 2 * cross * cross.deriv() * seasonal + cross**2 * seasonal.deriv()
    scale = np.abs(slope.coef).max()
    roots = poly(slope.coef / scale).trim(1e-14).roots().real if scale > 0 else []
    return [(float(a), float(cross(a) / seasonal(a))) for a in roots if seasonal(a) > 1e-12 * g.trace()]


def solve(moments: Sequence[float]) -> tuple[float, float, float]:
    """(a, b, sum of squared errors) from the ten sums of products; of several optima the one nearest to zero."""
    g = np.zeros((4, 4))
    for (i, j), value in zip(_PAIRS, moments, strict=True):
        g[i, j] = g[j, i] = value
    size = g.trace()
    if size == 0:
        return 0.0, 0.0, 0.0
    g /= size
    found = [(0.0, 0.0)]
    found += [(g[0, 1] / g[1, 1], 0.0)] if g[1, 1] > 0 else []
    found += [(0.0, g[0, 2] / g[2, 2])] if g[2, 2] > 0 else []
    found += _candidates(g)
    swapped = g[np.ix_([0, 2, 1, 3], [0, 2, 1, 3])]
    found += [(a, b) for b, a in _candidates(swapped)]

    def errors(a: float, b: float) -> float:
        terms = np.array([1.0, -a, -b, a * b])
        return max(float(terms @ g @ terms), 0.0)

    lowest = min(errors(a, b) for a, b in found)
    a, b = min((x for x in found if errors(*x) <= lowest + 1e-13), key=lambda x: x[0] ** 2 + x[1] ** 2)
    return a, b, errors(a, b) * size


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in SOLUTION]))
def _solved(moments: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([solve(m) for m in moments], columns=SOLUTION)


def fit(series: DataFrame, keys: Sequence[str], target: str = "alert_count", order: str = "bucket", season: int = SEASON) -> DataFrame:
    """One row per series: keys, n, last_<order>, ar, seasonal_ar, variance, recent.

    ``recent`` holds the last ``season + 1`` values, oldest first. Series shorter than
    two seasons and two rows are left out.
    """
    ship_package(series.sparkSession)
    in_order = Window.partitionBy(*keys).orderBy(order)
    y = F.col(target).cast("double")
    lagged = series.select(
        *keys, order, y.alias("y0"), *[F.lag(y, k).over(in_order).alias(f"y{i}") for i, k in enumerate([1, season, season + 1], 1)],
        F.row_number().over(in_order).alias("position"), F.count("*").over(Window.partitionBy(*keys)).alias("n"),
    )
    # Rows without all lags add nothing: their products are null.
    complete = F.col("y3").isNotNull()
    products = [F.sum(F.when(complete, F.col(f"y{i}") * F.col(f"y{j}"))) for i, j in _PAIRS]
    recent = F.collect_list(F.when(F.col("position") >= F.col("n") - season, F.struct("position", "y0")))
    fitted = (
        lagged.where(F.col("n") >= 2 * season + 2).groupBy(*keys, "n")
        .agg(F.max(order).alias(f"last_{order}"), F.array(*products).alias("moments"), F.array_sort(recent)["y0"].alias("recent"))
        .withColumn("solved", _solved("moments"))
    )
    return fitted.select(
        *keys, "n", f"last_{order}", "solved.ar", "solved.seasonal_ar",
        (F.col("solved.squared_errors") / (F.col("n") - season - 1)).alias("variance"), "recent",
    )


def forecast(models: DataFrame, horizon: int | Column, season: int = SEASON) -> DataFrame:
    """Continue every fitted series: its columns with step (from 1), prediction and standard_error.

    Predictions stand in for unknown values, and future errors are zero.
    """
    steps = F.sequence(F.lit(1), horizon if isinstance(horizon, Column) else F.lit(horizon))

    def extend(values: Column, _: Column) -> Column:
        a, b = F.col("ar"), F.col("seasonal_ar")
        step = a * F.element_at(values, -1) + b * F.element_at(values, -season) - a * b * F.element_at(values, -season - 1)
        return F.concat(values, F.array(step))

    continued = F.slice(F.aggregate(steps, F.col("recent"), extend), season + 2, F.size(steps))
    # The errors of a forecast k steps ahead add up with weights 1, a, ..., a^(k-1).
    spread = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.lit(0.0), lambda total, _: total * F.col("ar") * F.col("ar") + 1.0)
    return (
        models.select("*", F.posexplode(continued).alias("at", "prediction")).withColumn("step", F.col("at") + 1)
        .withColumn("standard_error", F.sqrt(F.col("variance") * spread)).drop("at", "recent")
    )


def backtest(
    series: DataFrame, keys: Sequence[str], target: str = "alert_count", test_size: float = 0.2, order: str = "bucket", season: int = SEASON
) -> DataFrame:
    """Fit each series' training part and forecast its whole holdout at once.

    Returns keys, order, actual, prediction. Series with a training part under two
    seasons and two rows, or with a forecast that grows beyond all numbers, are left out.
    """
    split = fe.chronological_split(series, keys, order, test_size, strict=False)
    holdout = split.where("NOT is_train")
    horizons = holdout.groupBy(*keys).agg(F.count("*").cast("int").alias("horizon"))
    models = fit(split.where("is_train").select(*keys, order, target), keys, target, order, season).join(horizons, keys)
    finite = F.every(F.col("prediction") * 0 == 0).over(Window.partitionBy(*keys))
    ahead = forecast(models, F.col("horizon"), season).withColumn("finite", finite).where("finite")
    return (
        holdout.select(*keys, order, "position", F.col(target).cast("double").alias("actual"))
        .join(ahead.select(*keys, (F.col("n") + F.col("step")).alias("position"), "prediction"), [*keys, "position"])
        .select(*keys, order, "actual", "prediction")
    )
