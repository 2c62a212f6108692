"""Scoring-service traffic jobs over the request log: limiter replay, counters,
latency statistics, SLO reports, dashboard rates and alert episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.functions.time import MICROS_PER_HOUR, floor_instant
from alertcast.operators import alerting, quantiles, ratelimit
from alertcast.operators import requests as rq
from alertcast.tables import read_table

LIMIT = 60
WINDOW_SECONDS = 60


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client key and exemption of every distinct request."""
    return rq.client_keys(request_log(spark, tables_dir))


def limiter_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed limiter decisions (60 per 60 s per client) for non-exempt requests."""
    keyed = keys(spark, tables_dir).where(~F.col("exempt"))
    return ratelimit.rate_limit_decisions(keyed, LIMIT, WINDOW_SECONDS)


def most_throttled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 clients by denied requests."""
    return ratelimit.throttled_clients(limiter_decisions(spark, tables_dir), 20)


def counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.request_counters(request_log(spark, tables_dir))


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.predictions_by_model(request_log(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.latency_histogram(request_log(spark, tables_dir))


def route_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.histogram_quantile_by_route(histogram(spark, tables_dir), 0.95)


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.windowed_rates(request_log(spark, tables_dir), 300)


def percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.latency_percentiles(request_log(spark, tables_dir))


def slo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.slo_report(request_log(spark, tables_dir))


def slo_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.daily_slo(request_log(spark, tables_dir))


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily p50/p95/p99 per path (rank error about 1e-4 of n)."""
    reqs = rq.distinct_requests(request_log(spark, tables_dir)).select(
        rq.utc_day(F.col("ts")).alias("day"), "path", "latency_s"
    )
    return quantiles.approx_quantiles(reqs, ["day", "path"], "latency_s", (0.5, 0.95, 0.99), ["p50", "p95", "p99"])


def approx_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact requests and HyperLogLog++ distinct clients per UTC hour (1% standard error)."""
    k = keys(spark, tables_dir)
    return k.groupBy(floor_instant(F.col("ts"), MICROS_PER_HOUR).alias("hour")).agg(
        F.count("*").alias("requests"), F.approx_count_distinct("client_key", 0.01).alias("approx_clients")
    )


def episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerting.alert_episodes(request_log(spark, tables_dir))
