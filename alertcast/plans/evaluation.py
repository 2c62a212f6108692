"""Side-by-side views of the exact forecasters' holdout errors: pivot, rounded
summary, per-series A/B, and the per-region leaderboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.operators.registry import compare_metrics
from alertcast.plans import alerts
from alertcast.workspace import fresh_dir


def _naive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-naive errors keyed by series: the global one and each region."""
    glob = alerts.naive_global(spark, tables_dir).select(
        F.lit(alerts.GLOBAL_SERIES).alias("series"), "n", "mae", "rmse", "mape"
    )
    reg = alerts.naive_by_region(spark, tables_dir).withColumnRenamed("region", "series")
    return glob.unionByName(reg.select("series", "n", "mae", "rmse", "mape"))


def metrics_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region by model MAE table for seasonal naive and AR(1)."""
    naive = alerts.naive_by_region(spark, tables_dir).select("region", F.col("mae").alias("seasonal_naive_mae"))
    ar1 = (
        alerts.ar1_by_series(spark, tables_dir)
        .where(F.col("series") != alerts.GLOBAL_SERIES)
        .select(F.col("series").alias("region"), F.col("mae").alias("ar1_mae"))
    )
    return naive.join(ar1, "region", "full_outer")


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-model errors, global and per region, rounded half-even to 3 decimals."""
    naive = _naive_rows(spark, tables_dir).withColumn("model", F.lit("seasonal_naive"))
    ar1 = alerts.ar1_by_series(spark, tables_dir).drop("phi").withColumn("model", F.lit("ar1"))
    rows = naive.unionByName(ar1)
    scope = F.when(F.col("series") == alerts.GLOBAL_SERIES, F.lit("global")).otherwise(F.lit("region"))
    return rows.select(
        scope.alias("scope"),
        "series",
        "model",
        "n",
        *[F.bround(F.col(m), 3).alias(m) for m in ("mae", "rmse", "mape")],
    )


def summary_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary as a JSON report file with its run time."""
    out_dir = out_dir or fresh_dir(spark, "evaluation")
    table = summary(spark, tables_dir)
    table.agg(
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("run_at"),
        F.sort_array(F.collect_list(F.struct("scope", "model", "series", "n", "mae", "rmse", "mape"))).alias("rows"),
    ).coalesce(1).write.mode("overwrite").json(f"{out_dir}/evaluation_summary")
    return table


def naive_vs_ar1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/B on the same holdout per series: A is AR(1), B seasonal naive."""
    a = alerts.ar1_by_series(spark, tables_dir).select("series", F.col("mae").alias("mae_a"))
    b = _naive_rows(spark, tables_dir).select("series", F.col("mae").alias("mae_b"))
    cmp = compare_metrics(F.col("mae_a"), F.col("mae_b"), F.lit("ar1"), F.lit("seasonal_naive"))
    return a.join(b, "series").select(
        "series",
        "mae_a",
        "mae_b",
        cmp["delta"].alias("delta"),
        cmp["relative_delta"].alias("relative_delta"),
        cmp["winner"].alias("winner"),
        F.lit("holdout_ab").alias("source"),
    )


def best_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest-MAE exact forecaster per region; ties go to seasonal naive."""
    naive = alerts.naive_by_region(spark, tables_dir).select(
        "region", F.lit("seasonal_naive").alias("model"), F.lit(0).alias("pref"), "mae"
    )
    ar1 = (
        alerts.ar1_by_series(spark, tables_dir)
        .where(F.col("series") != alerts.GLOBAL_SERIES)
        .select(F.col("series").alias("region"), F.lit("ar1").alias("model"), F.lit(1).alias("pref"), "mae")
    )
    cands = naive.unionByName(ar1)
    best = F.min_by(F.struct("model", "mae"), F.struct("mae", "pref"))
    return cands.groupBy("region").agg(best.alias("b"), F.count("*").cast("int").alias("n_candidates")).select(
        "region", F.col("b.model").alias("best_model"), F.col("b.mae").alias("best_mae"), "n_candidates"
    )
