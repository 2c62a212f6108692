"""Closed-form forecasters expressed as window plans: seasonal naive and AR(1).

A backtest returns one row per holdout point (keys, bucket, actual,
prediction); :func:`alertcast.functions.metrics.regression_metrics` turns
those into errors. Each series is sorted once by its window; per-series
statistics are window aggregates over the same partitioning, so the whole
backtest is a single shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertcast.functions.time import MICROS_PER_HOUR
from alertcast.operators.features import chronological_split, lag_column_name, series_window


def seasonal_naive_backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    target: str = "alert_count",
    order: str = "bucket",
    season: int = 24,
    test_size: float = 0.2,
    short: str = "error",
    lagged: bool = False,
) -> DataFrame:
    """Predict each holdout point by the value ``season`` rows earlier.

    History for the lag is training plus holdout actuals, so every holdout
    point has a prediction once training holds a full season. ``short``:
    ``"error"`` fails the job when a series has fewer than ``season`` training
    rows, ``"skip"`` leaves such series (and empty holdouts) out. ``lagged`` says that
    the series was made with its positions and the lag of one season.
    """
    keys = list(keys)
    split = chronological_split(series, keys, order, test_size, strict=(short == "error"), placed=lagged)
    y = F.col(target).cast("double")
    earlier = F.col(lag_column_name(target, season)) if lagged else F.lag(y, season).over(series_window(keys, order))
    out = split.withColumn("prediction", earlier).withColumn("actual", y)
    if short == "error":
        # Part of the prediction itself: a guard in a column that nobody reads is never evaluated.
        missing = F.raise_error(F.lit(f"Seasonal naive needs at least {season} training rows"))
        out = out.withColumn("prediction", F.when(F.col("n_train") < season, missing).otherwise(F.col("prediction")))
    else:
        out = out.where((F.col("n_train") >= season) & (F.col("n") > F.col("n_train")))
    return out.where(~F.col("is_train")).select(*keys, order, "actual", "prediction")


def seasonal_naive_forecast(
    series: DataFrame,
    keys: Sequence[str],
    target: str = "alert_count",
    order: str = "bucket",
    season: int = 24,
    horizon: int = 48,
    short: str = "error",
) -> DataFrame:
    """Forecast ``horizon`` hours past each series' last bucket by repeating the value one
    season earlier. Steps beyond one season fall on unobserved hours and are NULL.
    A series with fewer than ``season`` rows fails the job (``short="error"``) or
    is left out (``short="skip"``)."""
    keys = list(keys)
    # The newest row of each hour of the season: one pass that keeps a few values per
    # series, where a join would carry every series twice.
    hour = F.floor(F.unix_micros(order) / F.lit(MICROS_PER_HOUR))
    newest = series.groupBy(*keys, F.pmod(hour, F.lit(season)).alias("_place")).agg(
        F.max(order).alias("_source"), F.max_by(F.col(target).cast("double"), order).alias("_value"), F.count("*").alias("_rows")
    )
    last = newest.groupBy(*keys).agg(
        F.max("_source").alias("_last"),
        F.sum("_rows").alias("_n"),
        F.map_from_entries(F.collect_list(F.struct("_source", "_value"))).alias("_recent"),
    )
    if short == "skip":
        last = last.where(F.col("_n") >= season)
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn(order, F.timestamp_micros(F.unix_micros("_last") + F.col("step") * F.lit(MICROS_PER_HOUR)))
    source = F.timestamp_micros(F.unix_micros(order) - F.lit(season * MICROS_PER_HOUR))
    missing = F.raise_error(F.lit(f"Forecast needs at least {season} history rows"))
    return steps.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        order,
        F.when(F.col("_n") < season, missing).when(F.col("step") <= season, F.try_element_at("_recent", source)).alias("prediction"),
    )


def ar1_backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    target: str = "alert_count",
    order: str = "bucket",
    test_size: float = 0.2,
) -> DataFrame:
    """AR(1) without intercept by conditional least squares, multi-step holdout forecast.

    ``phi = sum(y[t] * y[t-1]) / sum(y[t-1]^2)`` over training rows ``t >= 2``;
    holdout step ``h`` is ``y[T] * phi^h``. Series with ``T < 3`` or a zero
    denominator are left out. Returns prediction rows with ``phi``.
    """
    keys = list(keys)
    split = chronological_split(series, keys, order, test_size, strict=False)
    w = series_window(keys, order)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    y = F.col(target).cast("double")
    y1 = F.lag(y, 1).over(w)
    train_pair = F.col("is_train") & (F.col("position") >= 2)
    staged = split.withColumn("_y", y).withColumn("_y1", y1)
    staged = staged.withColumns(
        {
            "_num": F.sum(F.when(train_pair, F.col("_y") * F.col("_y1"))).over(whole),
            "_den": F.sum(F.when(train_pair, F.col("_y1") * F.col("_y1"))).over(whole),
            "_last": F.max(F.when(F.col("position") == F.col("n_train"), F.col("_y"))).over(whole),
        }
    )
    kept = staged.where(
        (F.col("n_train") >= 3) & (F.col("_den") != 0) & ~F.col("is_train")
    ).withColumn("phi", F.col("_num") / F.col("_den"))
    h = (F.col("position") - F.col("n_train")).cast("double")
    return kept.select(
        *keys,
        order,
        "phi",
        F.col("_y").alias("actual"),
        (F.col("_last") * F.pow(F.col("phi"), h)).alias("prediction"),
    )
