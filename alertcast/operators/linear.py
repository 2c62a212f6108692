"""Ordinary least squares with an intercept from one distributed aggregate.

The fit needs only feature means and the covariance matrix (``d x d`` plus
``d`` covariances with the target), computed by Spark's numerically stable
``covar_pop`` in a single pass however many rows there are. The small solve
on the driver uses the pseudo-inverse, which gives the minimum-norm
coefficients when the design is rank-deficient.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Prediction as a column expression (stays inside whole-stage codegen)."""
        expr = F.lit(self.intercept)
        for name, c in self.coefficients.items():
            expr = expr + F.lit(c) * F.col(name).cast("double")
        return expr


def _moments(features: Sequence[str], target: str) -> list[Column]:
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(x)] + [F.avg(y).alias("my"), F.count("*").alias("n")]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]
    return aggs + [F.covar_pop(c, y).alias(f"cy{i}") for i, c in enumerate(x)]


def _solved(row: Row, features: Sequence[str], rcond: float) -> LinearModel:
    d = len(features)
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = row[f"c{i}_{j}"] or 0.0
    sxy = np.array([row[f"cy{i}"] or 0.0 for i in range(d)])
    beta = np.linalg.pinv(sxx, rcond=rcond) @ sxy if d else np.zeros(0)
    means = np.array([row[f"m{i}"] for i in range(d)])
    intercept = float(row["my"] - means @ beta) if d else float(row["my"])
    return LinearModel(intercept, {f: float(b) for f, b in zip(features, beta)})


def fit_ols(df: DataFrame, features: Sequence[str], target: str, rcond: float = 1e-10) -> LinearModel:
    features = list(features)
    row = df.agg(*_moments(features, target)).first()
    if not row["n"]:
        raise ValueError("Cannot fit a linear model on no rows")
    return _solved(row, features, rcond)


def fit_ols_by_key(df: DataFrame, key: str, features: Sequence[str], target: str, rcond: float = 1e-10) -> dict[object, LinearModel]:
    """One model per value of ``key``, of which there must be few: one row of moments each is solved on the driver."""
    features = list(features)
    return {row[key]: _solved(row, features, rcond) for row in df.groupBy(key).agg(*_moments(features, target)).collect()}
