"""Replay of past forecasts: each day with the model version that was current at its start.

A forecast is recursive: the prediction of one hour is the previous-hour input of
the next. Each day is one row that holds its hours in order, and the predictions
are folded over them, so days are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertcast.functions.time import MICROS_PER_DAY
from alertcast.operators import scoring
from alertcast.operators.features import calendar_features
from alertcast.operators.registry import distinct_versions

PREVIOUS, DAY_BEFORE = "alert_count_lag_1", "alert_count_lag_24"
INPUTS = ("hour", "day_of_week", "is_weekend", PREVIOUS, DAY_BEFORE)
DAY_HOURS = 24


def forecast_days(series: DataFrame) -> DataFrame:
    """``origin, before, hours``: each UTC day that follows a whole day of the series.

    ``series`` has one row per hour (``bucket, alert_count``) without gaps. ``before``
    is the count of the hour before the origin; ``hours`` has bucket, actual count and
    the inputs known at the origin.
    """
    day = F.floor(F.unix_micros("bucket") / MICROS_PER_DAY)
    hour = F.struct("bucket", F.col("alert_count").alias("actual"), "hour", "day_of_week", "is_weekend")
    days = calendar_features(series).groupBy(day.alias("day")).agg(F.sort_array(F.collect_list(hour)).alias("hours"))
    earlier = days.where(F.size("hours") == DAY_HOURS).select((F.col("day") + 1).alias("day"), F.col("hours.actual").alias("counts"))
    known = F.transform("hours", lambda x, i: x.withField(DAY_BEFORE, F.get("counts", i)))
    return days.join(earlier, "day").select(
        F.timestamp_micros(F.col("day") * MICROS_PER_DAY).alias("origin"), F.element_at("counts", -1).alias("before"), known.alias("hours")
    )


def recursive_predictions(hours: str, before: str) -> Column:
    """Predictions of the model in ``feature_columns, intercept, weights, leaves`` for each of ``hours``, in order."""

    def add_next(made: Column, hour: Column) -> Column:
        inputs = [x for name in INPUTS if name != PREVIOUS for x in (F.lit(name), hour[name].cast("double"))]
        features = F.create_map(*inputs, F.lit(PREVIOUS), F.element_at(made, -1))
        # A one-element array names the map, so it is built once for each hour.
        return F.concat(made, F.transform(F.array(features), scoring.model_output))

    made = F.aggregate(hours, F.array(F.col(before).cast("double")), add_next)
    return F.slice(made, F.lit(2), F.size(hours))


def replay_forecasts(
    series: DataFrame, model_name: str, versions: DataFrame, promotions: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """``bucket, origin, version, actual, prediction`` for every hour of the forecast days.

    Days without a current, stored version are left out, and so are those whose version
    has no stored model or needs inputs that the series does not give.
    """
    days = forecast_days(series).withColumn("model_name", F.lit(model_name))
    usable = distinct_versions(versions).where(F.size(F.array_except("feature_columns", F.array(*map(F.lit, INPUTS)))) == 0)
    key = ["model_name", "version"]
    own = F.col("model_name") == model_name
    models = usable.select(*key, "feature_columns").where(own).join(scoring.scoring_models(artifacts.where(own)), key)
    current = scoring.resolve_versions(days, promotions.where(own), "origin")
    forecasts = current.join(models, key).select(
        "origin", "version", F.explode(F.arrays_zip("hours", recursive_predictions("hours", "before").alias("predictions"))).alias("x")
    )
    return forecasts.select("x.hours.bucket", "origin", "version", F.col("x.hours.actual").alias("actual"), F.col("x.predictions").alias("prediction"))
