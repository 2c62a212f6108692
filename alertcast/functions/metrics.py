"""Error metrics and relative-change expressions shared by backtests and monitors."""


from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    prediction: str = "prediction",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """``n``, MAE, RMSE and MAPE (percent) per group, from one hash aggregate.

    MAPE divides by the actual, or by 1 where the actual is 0, and zero
    actuals stay in the mean. NaN predictions are treated as missing.
    """
    y = F.col(actual).cast("double")
    p = F.nanvl(F.col(prediction).cast("double"), F.lit(None).cast("double"))
    e = y - p
    denom = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs(e / denom))).alias("mape"),
        *extra,
    )


def relative_change(old: Column, new: Column) -> Column:
    """``new`` when ``old`` is 0, else ``(new - old) / |old|``."""
    return F.when(old == 0, new).otherwise((new - old) / F.abs(old))


def _fixed_udf(decimals: int):
    import pandas as pd

    @F.pandas_udf("string")
    def fmt(x: pd.Series) -> pd.Series:
        return x.map(lambda v: None if v is None or v != v else format(float(v), f".{decimals}f"))

    return fmt


def fixed(x: Column, decimals: int) -> Column:
    """Text of ``x`` with ``decimals`` digits, rounded half to even on the exact binary
    value (as Python formats floats). JVM formatting rounds the shortest decimal
    text half up, which differs on ties, so this small formatter runs in Arrow
    batches; it is applied to alert rows only, after all filtering."""
    return _fixed_udf(decimals)(x.cast("double"))
