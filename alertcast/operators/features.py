"""Calendar and lag features, and the chronological train/holdout cut.

All window functions of one series share ``partitionBy(keys).orderBy(bucket)``
so Spark sorts each series once. With no keys the window has no partition
column, which is only meant for one global series (one row per hour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertcast.functions.time import DEFAULT_ZONE, instant_to_wall

DEFAULT_LAGS = (1, 24)
CALENDAR_COLUMNS = ("hour", "day_of_week", "is_weekend")


def series_window(keys: Sequence[str], order: str = "bucket") -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def calendar_features(df: DataFrame, bucket: str = "bucket", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local ``hour`` (0-23), ``day_of_week`` (Monday 0) and ``is_weekend`` (0/1)."""
    wall = instant_to_wall(F.col(bucket), zone)
    dow = F.weekday(wall)
    return df.withColumns(
        {
            "hour": F.hour(wall).cast("int"),
            "day_of_week": dow.cast("int"),
            "is_weekend": dow.isin(5, 6).cast("int"),
        }
    )


def lag_column_name(target: str, k: int) -> str:
    return f"{target}_lag_{k}"


def lag_features(
    df: DataFrame,
    target: str = "alert_count",
    lags: Sequence[int] | None = None,
    keys: Sequence[str] = (),
    order: str = "bucket",
) -> DataFrame:
    """``<target>_lag_<k>``: the target ``k`` rows earlier in the same series (double).

    ``None`` or an empty list means lags 1 and 24. Lags never cross keys.
    """
    lags = list(lags) if lags else list(DEFAULT_LAGS)
    w = series_window(keys, order)
    y = F.col(target).cast("double")
    return df.withColumns({lag_column_name(target, k): F.lag(y, k).over(w) for k in lags})


def build_features(
    series: DataFrame,
    target: str = "alert_count",
    lags: Sequence[int] | None = None,
    keys: Sequence[str] = (),
    order: str = "bucket",
    zone: str = DEFAULT_ZONE,
    drop_na: bool = True,
    lagged: bool = False,
) -> DataFrame:
    """Calendar features plus lags; rows with a missing lag dropped (``n - max(lags)`` remain).

    ``lagged`` says that the series was made with its lag columns."""
    lags = list(lags) if lags else list(DEFAULT_LAGS)
    out = series if lagged else lag_features(series, target, lags, keys, order)
    out = calendar_features(out, order, zone).withColumn(target, F.col(target).cast("double"))
    cols = [*keys, order, target, *CALENDAR_COLUMNS, *[lag_column_name(target, k) for k in lags]]
    out = out.select(*cols)
    if drop_na:
        out = out.dropna(subset=[lag_column_name(target, k) for k in lags])
    return out


def feature_columns(target: str = "alert_count", lags: Sequence[int] | None = None) -> list[str]:
    """Model inputs in training order: calendar columns, then lags."""
    lags = list(lags) if lags else list(DEFAULT_LAGS)
    return [*CALENDAR_COLUMNS, *[lag_column_name(target, k) for k in lags]]


def train_row_count(n: Column, test_size: float) -> Column:
    """``floor(n * (1 - test_size))`` in double arithmetic, as the cut is defined."""
    return F.floor(n.cast("double") * F.lit(1.0 - test_size)).cast("bigint")


def chronological_split(
    df: DataFrame,
    keys: Sequence[str] = (),
    order: str = "bucket",
    test_size: float = 0.2,
    strict: bool = True,
    placed: bool = False,
) -> DataFrame:
    """Add ``position`` (1-based), ``n``, ``n_train`` and ``is_train`` per series.

    ``placed`` says that the series was made with ``position`` and ``n``.

    The first ``floor(n * (1 - test_size))`` rows train. With ``strict`` a
    series shorter than 3 rows or a cut leaving a side empty fails the job.
    """
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    if not placed:
        w = series_window(keys, order)
        whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
        df = df.withColumns({"position": F.row_number().over(w), "n": F.count(F.lit(1)).over(whole)})
    out = df.withColumn("n_train", train_row_count(F.col("n"), test_size))
    if strict:
        bad = (F.col("n") < 3) | (F.col("n_train") < 1) | (F.col("n_train") >= F.col("n"))
        out = out.withColumn(
            "n_train",
            F.when(
                bad,
                F.raise_error(
                    F.concat(F.lit("Series too short for a chronological split: n="), F.col("n").cast("string"))
                ),
            ).otherwise(F.col("n_train")),
        )
    return out.withColumn("is_train", F.col("position") <= F.col("n_train"))
