"""Batch jobs that write tables: alert CSV ingestion and series preparation.

Outputs go under a folder given by the caller (a fresh folder below the
session's checkpoint root by default). Reruns overwrite the job's own tables,
so the same input always leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.functions.time import local_date
from alertcast.operators import events as ev
from alertcast.operators import features as fe
from alertcast.operators import resample as rs
from alertcast.plans import alerts
from alertcast.sources.alert_csv import write_snapshot
from alertcast.workspace import fresh_dir


def ingest_alert_rows(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Validate raw alert lines: keep a raw snapshot, write accepted events
    partitioned by local date and rejected lines with their reason.

    Returns the quarantine table.
    """
    write_snapshot(rows.select("row_id", "timestamp", "region", "location", "alert_type"), f"{out_dir}/raw_snapshot")
    annotated = ev.annotate_alert_rows(rows.select("row_id", "timestamp", "region", "location", "alert_type"))
    annotated = annotated.dropDuplicates(["row_id"]).persist()
    accepted = annotated.where(F.col("reject_reason").isNull()).select(
        "row_id", "event_ts", "region", "location", "alert_type", local_date(F.col("event_ts")).alias("local_date")
    )
    # No shuffle before the partitioned write: each task writes its rows per date, so a
    # hot date never lands in one task.
    accepted.sortWithinPartitions("local_date").write.mode("overwrite").partitionBy("local_date").parquet(
        f"{out_dir}/events"
    )
    rejected = annotated.where(F.col("reject_reason").isNotNull()).select(
        "row_id", "timestamp", "region", F.col("reject_reason").alias("reason")
    )
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    annotated.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def ingest_alert_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily load over the loaded alert lines; returns the quarantine."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    return ingest_alert_rows(spark, alerts.alert_rows(spark, tables_dir), out_dir)


def prepare_series_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, count once, and write the hourly global series, the feature matrix
    and the regional panel. Returns the written feature matrix."""
    out_dir = out_dir or fresh_dir(spark, "prepare")
    rows = alerts.alert_rows(spark, tables_dir)
    report = ev.event_contract_report(rows)
    report.write.mode("overwrite").parquet(f"{out_dir}/contract_report")
    events = ev.clean_alert_events(rows)
    # Counts per (region, hour) are computed once; the global series is their sum.
    sparse = rs.bucket_counts(events, ["region"]).persist()
    glob_sparse = sparse.groupBy("bucket").agg(F.sum("alert_count").alias("alert_count"))
    bounds = glob_sparse.agg(F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"))
    spine = rs.expand_instants(bounds, "_lo", "_hi", 3600 * 1_000_000, "bucket").select("bucket")
    series = spine.join(glob_sparse, "bucket", "left").select(
        "bucket", F.coalesce(F.col("alert_count"), F.lit(0)).cast("bigint").alias("alert_count")
    )
    series.write.mode("overwrite").parquet(f"{out_dir}/hourly_global")
    series = spark.read.parquet(f"{out_dir}/hourly_global")
    rs.densify_hourly(sparse, ["region"], spine="full").write.mode("overwrite").parquet(f"{out_dir}/regional_panel")
    fe.build_features(series).write.mode("overwrite").parquet(f"{out_dir}/feature_matrix")
    sparse.unpersist()
    return spark.read.parquet(f"{out_dir}/feature_matrix")
