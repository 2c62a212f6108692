"""Batch scoring and forecast replay with the registered models, over the folder of input tables.

Models come from the given tables and, where a state folder is set, from what
earlier jobs registered there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertcast.functions.metrics import regression_metrics
from alertcast.operators import replay, scoring
from alertcast.plans import alerts, monitoring
from alertcast.streaming.jobs import score_rows
from alertcast.tables import read_table
from alertcast.workspace import fresh_dir


def score_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row with its version, what its features lack, and the prediction if its batch is valid."""
    return score_rows(
        read_table(spark, tables_dir, "scoring_rows"),
        monitoring.versions(spark, tables_dir),
        monitoring.promotions(spark, tables_dir),
        scoring.scoring_models(monitoring.artifacts(spark, tables_dir)),
    )


def score_batches_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of all batches that can be served whole.

    Writes ``rows`` and ``refused_batches`` under ``out_dir`` (a new folder unless
    given): a batch with an invalid row, or with a version that has no stored
    model, is refused with its reasons and returns nothing.
    """
    out_dir = out_dir or fresh_dir(spark, "scored-batches")
    checked = scoring.check_rows(
        read_table(spark, tables_dir, "scoring_rows"),
        monitoring.promotions(spark, tables_dir),
        monitoring.versions(spark, tables_dir),
    )
    scored = scoring.predict_rows(checked, scoring.scoring_models(monitoring.artifacts(spark, tables_dir)))
    problem = F.when(F.col("status") != scoring.OK, F.col("status")).when(~F.col("has_model"), F.lit(scoring.NO_ARTIFACT))
    served = F.count("problem").over(Window.partitionBy("batch_id")) == 0
    scored.withColumn("problem", problem).withColumn("served", served).select(
        "score_id", "batch_id", "region", "model_name", "version", "prediction", "problem", "served"
    ).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    refused = rows.where("NOT served").groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), F.array_sort(F.collect_set("problem")).alias("reasons")
    )
    refused.write.mode("overwrite").parquet(f"{out_dir}/refused_batches")
    return rows.where("served").drop("problem", "served")


def forecast_replay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every day of the global series with the version of that day, next to the actual counts.

    Writes ``forecasts``, and the errors of each version as ``version_metrics``, under
    ``out_dir`` (a new folder unless given).
    """
    out_dir = out_dir or fresh_dir(spark, "forecast-replay")
    replay.replay_forecasts(
        alerts.global_hourly_counts(spark, tables_dir), "gbt_global",
        monitoring.versions(spark, tables_dir), monitoring.promotions(spark, tables_dir), monitoring.artifacts(spark, tables_dir),
    ).write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    regression_metrics(forecasts, ["version"]).write.mode("overwrite").parquet(f"{out_dir}/version_metrics")
    return forecasts
