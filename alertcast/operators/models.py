"""Per-series model backtests run as grouped pandas functions.

Each series (or series and trial) is one group: Spark shuffles the feature
rows by key and each task fits its series with NumPy, so thousands of small
fits run side by side. A group is one series' rows (one per hour of its span),
bounded by the time range rather than by the event volume.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from alertcast.operators import arima
from alertcast.operators.boosting import BoosterParams, HistogramBooster
from alertcast.session import ship_package

_SINGLE = "_series"


def _prediction_schema(df: DataFrame, keys: Sequence[str], order: str) -> StructType:
    fields = [df.schema[k] for k in keys]
    return StructType(
        [*fields, StructField(order, TimestampType()), StructField("actual", DoubleType()), StructField("prediction", DoubleType())]
    )


def _cut(m: int, test_size: float) -> int:
    return int(math.floor(m * (1.0 - test_size)))


def fit_partitions(spark) -> int:
    """Partition count for Python-heavy grouped fits: a few tasks per core, so
    uneven group sizes still balance.

    An explicit count keeps adaptive execution from coalescing a small (in
    bytes) but compute-heavy shuffle into a handful of tasks.
    """
    conf = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(conf, 4 * spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``keys`` over :func:`fit_partitions` tasks (and make
    this package importable by the Python workers that will fit them)."""
    ship_package(df.sparkSession)
    return df.repartition(fit_partitions(df.sparkSession), *keys)


def _grouped(df: DataFrame, keys: Sequence[str], fn: Callable, schema: StructType) -> DataFrame:
    if keys:
        return spread(df, keys).groupBy(*keys).applyInPandas(fn, schema)
    ship_package(df.sparkSession)
    tagged = df.withColumn(_SINGLE, F.lit(0))
    inner = StructType([*schema.fields])
    return tagged.groupBy(_SINGLE).applyInPandas(lambda pdf: fn(pdf.drop(columns=[_SINGLE])), inner)


def booster_backtest(
    matrix: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    params: BoosterParams,
    test_size: float = 0.2,
    order: str = "bucket",
    min_rows: int = 2,
) -> DataFrame:
    """Fit boosted trees on each series' first ``floor(m * (1 - test_size))`` feature
    rows and predict the rest. Series with fewer than ``min_rows`` rows or an
    empty side are left out."""
    keys, features = list(keys), list(features)
    schema = _prediction_schema(matrix, keys, order)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        m = len(pdf)
        cut = _cut(m, test_size)
        if m < min_rows or cut < 1 or cut >= m:
            return pd.DataFrame(columns=schema.fieldNames())
        X = pdf[features].to_numpy(dtype=float)
        y = pdf[target].to_numpy(dtype=float)
        model = HistogramBooster(params).fit(X[:cut], y[:cut])
        out = pdf.iloc[cut:][[*keys, order]].copy()
        out["actual"] = y[cut:]
        out["prediction"] = model.predict(X[cut:])
        return out

    cols = [*keys, order, target, *features]
    return _grouped(matrix.select(*cols), keys, fit, schema)


def arima_backtest(
    series: DataFrame,
    keys: Sequence[str],
    target: str = "alert_count",
    order_spec: tuple[int, int, int] = (1, 0, 0),
    seasonal_order: tuple[int, int, int, int] = (0, 0, 0, 0),
    test_size: float = 0.2,
    order: str = "bucket",
) -> DataFrame:
    """Fit (S)ARIMA on each series' training part and forecast its whole holdout at
    once; series too short for the order, or whose fit fails, are left out."""
    keys = list(keys)
    schema = _prediction_schema(series, keys, order)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        m = len(pdf)
        cut = _cut(m, test_size)
        y = pdf[target].to_numpy(dtype=float)
        if cut < 3 or cut >= m:
            return pd.DataFrame(columns=schema.fieldNames())
        try:
            fc = arima.fit_forecast(y[:cut], m - cut, order_spec, seasonal_order)
        except (ValueError, np.linalg.LinAlgError):
            return pd.DataFrame(columns=schema.fieldNames())
        out = pdf.iloc[cut:][[*keys, order]].copy()
        out["actual"] = y[cut:]
        out["prediction"] = fc
        return out

    return _grouped(series.select(*keys, order, target), keys, fit, schema)
