"""Feature-drift monitoring: per-series feature means, stored references and
one-sided drift alerts, plus the scheduled check that seeds new references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertcast.functions.metrics import fixed, relative_change

DRIFT_FEATURES = ("alert_count", "hour", "day_of_week", "is_weekend")


def feature_means(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys + [feature, mean]`` for the listed columns, from one aggregate pass.

    Values are read leniently as doubles (non-numbers and NaN ignored); absent
    columns and columns without any number are left out.
    """
    present = [c for c in columns if c in df.columns]

    def as_number(c: str) -> Column:
        v = F.col(c).try_cast("double")
        return F.when(~F.isnan(v), v)

    wide = df.groupBy(*keys).agg(*[F.avg(as_number(c)).alias(c) for c in present])
    long = wide.unpivot(list(keys), present, "feature", "mean") if present else wide
    return long.where(F.col("mean").isNotNull())


def latest_references(baselines: DataFrame) -> DataFrame:
    """Reference mean per (series, feature): the latest stored row; NULL mean means none."""
    latest = baselines.groupBy("series", "feature").agg(F.max_by("mean", "stored_at").alias("reference_mean"))
    return latest.where(F.col("reference_mean").isNotNull())


def drift_alerts(current: DataFrame, baselines: DataFrame, threshold: float = 0.25, two_sided: bool = False) -> DataFrame:
    """Alerts where a current mean rose more than ``threshold`` over its reference
    (``two_sided`` also flags falls)."""
    ref = latest_references(baselines)
    joined = current.withColumnRenamed("mean", "current_mean").join(ref, ["series", "feature"])
    rel = relative_change(F.col("reference_mean"), F.col("current_mean"))
    joined = joined.withColumn("relative_change", rel)
    test = F.abs(F.col("relative_change")) if two_sided else F.col("relative_change")
    alerts = joined.where(test > F.lit(threshold)).withColumn("threshold", F.lit(threshold))
    pct = F.col("relative_change") * 100
    return alerts.select(
        "series",
        "feature",
        "reference_mean",
        "current_mean",
        "relative_change",
        "threshold",
        F.concat(
            F.lit("Drift on "),
            F.col("feature"),
            F.lit(": "),
            fixed(F.col("reference_mean"), 4),
            F.lit(" -> "),
            fixed(F.col("current_mean"), 4),
            F.lit(" ("),
            F.when(pct >= 0, F.lit("+")).otherwise(F.lit("")),
            fixed(pct, 1),
            F.lit("%)"),
        ).alias("message"),
    )


def drift_check(current: DataFrame, baselines: DataFrame, threshold: float = 0.25) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Status per series, the alerts, and the first references to store.

    A series with no stored non-null mean is new: its current means become its
    reference (returned for appending) and it raises nothing. Existing
    references are never replaced.
    """
    has_ref = baselines.where(F.col("mean").isNotNull()).select("series").distinct()
    series = current.select("series").distinct()
    new = series.join(has_ref, "series", "left_anti")
    alerts = drift_alerts(current, baselines, threshold)
    counts = alerts.groupBy("series").agg(F.count("*").alias("n_alerts"))
    status = (
        series.join(new.withColumn("_new", F.lit(True)), "series", "left")
        .join(counts, "series", "left")
        .select(
            "series",
            F.when(F.col("_new"), F.lit("reference_stored")).otherwise(F.lit("checked")).alias("status"),
            F.when(F.col("_new"), F.lit(0)).otherwise(F.coalesce(F.col("n_alerts"), F.lit(0))).cast("bigint").alias("n_alerts"),
        )
    )
    seeds = current.join(new, "series", "left_semi")
    return status, alerts, seeds
