"""Monitoring jobs: registry views, version comparisons, degradation and drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.operators import features as fe
from alertcast.operators import monitoring as mon
from alertcast.operators import registry as reg
from alertcast.plans import alerts
from alertcast.tables import read_if_present, read_table
from alertcast.workspace import configured_state_dir, fresh_dir, state_dir

DRIFT_THRESHOLD = 0.25
DEGRADATION_THRESHOLD = 0.15
Levels = tuple[DataFrame, DataFrame, DataFrame]


def _registry(spark: SparkSession, tables_dir: str, root: str) -> reg.ModelRegistry:
    return reg.ModelRegistry(
        spark, root, *(read_table(spark, tables_dir, name) for name in ("model_versions", "model_promotions", "model_artifacts"))
    )


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given versions, and those that earlier jobs registered in the state folder."""
    root = configured_state_dir(spark, "registry")
    return _registry(spark, tables_dir, root).versions() if root else read_table(spark, tables_dir, "model_versions")


def promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given promotions, and those of earlier jobs in the state folder."""
    root = configured_state_dir(spark, "registry")
    return _registry(spark, tables_dir, root).promotions() if root else read_table(spark, tables_dir, "model_promotions")


def artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given fitted models, and those of earlier jobs in the state folder."""
    root = configured_state_dir(spark, "registry")
    return _registry(spark, tables_dir, root).artifacts() if root else read_table(spark, tables_dir, "model_artifacts")


def normalized_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.normalize_metrics(versions(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.version_history(versions(spark, tables_dir))


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.current_versions(promotions(spark, tables_dir), versions(spark, tables_dir))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_snapshot(versions(spark, tables_dir), promotions(spark, tables_dir))


def consecutive_ab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.compare_consecutive_versions(versions(spark, tables_dir))


def degradation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.degradation_alerts(versions(spark, tables_dir), DEGRADATION_THRESHOLD)


def working_registry(spark: SparkSession, tables_dir: str) -> reg.ModelRegistry:
    """A registry that appends to the state folder, on top of the given log."""
    return _registry(spark, tables_dir, state_dir(spark, "registry"))


def append_history(versions: DataFrame, out_dir: str) -> None:
    """Append a history entry for each version that has none yet."""
    entries = reg.monitoring_history(versions, DEGRADATION_THRESHOLD)
    known = read_if_present(versions.sparkSession, f"{out_dir}/history", entries.schema).select("model_name", "version")
    entries.join(known, ["model_name", "version"], "left_anti").select(*entries.columns).write.mode("append").parquet(f"{out_dir}/history")


def monitoring_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append a history entry for each version that has none yet, and write this run's alerts and their count."""
    out_dir = out_dir or state_dir(spark, "monitoring")
    append_history(versions(spark, tables_dir), out_dir)
    alerts_df = reg.degradation_alerts(versions(spark, tables_dir), DEGRADATION_THRESHOLD)
    run_at = dt.datetime.now(dt.timezone.utc)
    alerts_df.select(F.lit(run_at).alias("run_at"), "model_name", "version", "metric", "message").write.mode(
        "append"
    ).json(f"{out_dir}/alerts")
    alerts_df.agg(F.lit(run_at).alias("run_at"), F.count("*").alias("n_alerts")).write.mode("append").json(
        f"{out_dir}/alert_counts"
    )
    return spark.read.parquet(f"{out_dir}/history")


def rollback_oldest_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll ``gbt_global`` back to its oldest stored version in a working registry."""
    registry = working_registry(spark, tables_dir)
    oldest = (
        reg.distinct_versions(registry.versions())
        .where(F.col("model_name") == "gbt_global")
        .agg(F.min("version"))
        .first()[0]
    )
    result = registry.rollback("gbt_global", oldest)
    return spark.createDataFrame(
        [result], "model_name string, current_version string, previous_current string, action string"
    )


# Drift ----------------------------------------------------------------------------


def current_feature_means(spark: SparkSession, tables_dir: str, levels: Levels | None = None) -> DataFrame:
    """Current means of the drift features for the global, every regional and every
    community series, under one ``series`` key; ``levels`` as in :func:`drift_check_job`."""
    cols = list(mon.DRIFT_FEATURES)
    glob_counts, regional_counts, local_counts = levels or alerts.hourly_counts_by_level(spark, tables_dir)
    glob = mon.feature_means(fe.build_features(glob_counts), cols).select(
        F.lit(alerts.GLOBAL_SERIES).alias("series"), "feature", "mean"
    )
    regional = mon.feature_means(fe.build_features(regional_counts, keys=["region"]), cols, ["region"])
    regional = regional.withColumnRenamed("region", "series")
    local = mon.feature_means(fe.build_features(local_counts, keys=["location"], lagged=True), cols, ["location"])
    local = local.withColumnRenamed("location", "series")
    return glob.unionByName(regional).unionByName(local)


def global_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.feature_means(alerts.global_feature_matrix(spark, tables_dir), list(mon.DRIFT_FEATURES))


def baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_baselines")


def drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.drift_alerts(current_feature_means(spark, tables_dir), baselines(spark, tables_dir), DRIFT_THRESHOLD)


def drift_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, levels: Levels | None = None) -> DataFrame:
    """Seed references for new series, write alerts with run time and count, return status.

    ``levels`` are the series of :func:`alertcast.plans.alerts.hourly_counts_by_level`, if they have been counted already.
    """
    out_dir = out_dir or state_dir(spark, "drift")
    # Written once: several steps read the means at the same time, and each would count the events again.
    means_dir = fresh_dir(spark, "feature-means")
    current_feature_means(spark, tables_dir, levels).write.parquet(means_dir)
    current_means = spark.read.parquet(means_dir)
    given = baselines(spark, tables_dir)
    references = given.unionByName(read_if_present(spark, f"{out_dir}/feature_baselines", given.schema))
    status, alerts_df, seeds = mon.drift_check(current_means, references, DRIFT_THRESHOLD)
    run_at = dt.datetime.now(dt.timezone.utc)
    alerts_df.withColumn("run_at", F.lit(run_at)).write.mode("append").parquet(f"{out_dir}/drift_alerts")
    alerts_df.agg(
        F.lit(run_at).alias("run_at"), F.count("*").alias("n_alerts")
    ).coalesce(1).write.mode("append").json(f"{out_dir}/drift_alert_counts")
    status.write.mode("overwrite").parquet(f"{out_dir}/status")
    # Last, so that this run's new references take no part in its own checks.
    seeds.select("series", "feature", "mean", F.lit(run_at).alias("stored_at")).write.mode("append").parquet(
        f"{out_dir}/feature_baselines"
    )
    return spark.read.parquet(f"{out_dir}/status")
