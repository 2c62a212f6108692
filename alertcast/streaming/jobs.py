"""Incremental forms of the batch jobs over arriving input files. Each ``*_stream``
function processes what has arrived (restartable from its checkpoint) and each
``*_view`` function reads the final result from the sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertcast.functions.time import hour_bucket
from alertcast.operators import events as ev
from alertcast.operators import feed
from alertcast.operators import ratelimit
from alertcast.operators import requests as rq
from alertcast.operators import scoring
from alertcast.streaming.incremental import folder_exists, latest_per_key, read_batches, read_stream, run_available, write_batch
from alertcast.tables import ALERT_ROWS, FEED_PAYLOADS, REQUEST_LOG, SCORING_ROWS

# Hourly alert counts ---------------------------------------------------------------


def hourly_counts_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Clean arriving alert lines and append their distinct (region, instant) pairs.

    Pairs are idempotent facts: replays and re-reports add nothing to the
    distinct count the view takes, so lines count however late they arrive.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = ev.clean_alert_events(batch)
        pairs = clean.select("region", "event_ts", hour_bucket(F.col("event_ts")).alias("bucket")).dropDuplicates(
            ["region", "event_ts"]
        )
        write_batch(pairs, f"{sink_dir}/events", batch_id)

    run_available(read_stream(spark, source_dir, ALERT_ROWS), process, checkpoint_dir)


def hourly_counts_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    pairs = read_batches(spark, f"{sink_dir}/events")
    return pairs.groupBy("region", "bucket").agg(F.count_distinct("event_ts").alias("n_events"))


# Windowed request rates --------------------------------------------------------------


def windowed_rates_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, window_seconds: int = 300) -> None:
    """Append each arriving request once per batch with its window; the view counts
    every request id once however many times or however late it arrived."""

    def process(batch: DataFrame, batch_id: int) -> None:
        slim = rq.distinct_requests(batch).select(
            "request_id",
            rq.floor_instant(F.col("ts"), window_seconds * 1_000_000).alias("window_start"),
            "status",
            "n_predictions",
        )
        write_batch(slim, f"{sink_dir}/requests", batch_id)

    run_available(read_stream(spark, source_dir, REQUEST_LOG), process, checkpoint_dir)


def windowed_rates_view(spark: SparkSession, sink_dir: str, window_seconds: int = 300) -> DataFrame:
    reqs = read_batches(spark, f"{sink_dir}/requests").dropDuplicates(["request_id"])
    return (
        reqs.groupBy("window_start", "status")
        .agg(F.count("*").alias("requests"), F.coalesce(F.sum("n_predictions"), F.lit(0)).cast("bigint").alias("predictions"))
        .withColumn("rate_per_s", F.col("requests") / F.lit(float(window_seconds)))
        .select("window_start", "status", "requests", "rate_per_s", "predictions")
    )


# Feed events ----------------------------------------------------------------------------


def feed_events_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Land each raw payload, parse it, and upsert per-pair partial aggregates.

    First sighting is a minimum and the endpoint flags are ORs, so merging the
    batch outputs in the view gives the same table whatever the arrival order.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{sink_dir}/raw_payloads", batch_id)
        landed = spark.read.parquet(f"{sink_dir}/raw_payloads/batch_id={batch_id}")
        events = feed.normalize_feed_records(feed.parse_feed_payloads(landed))
        write_batch(feed.merge_endpoints(events, landed), f"{sink_dir}/events", batch_id)

    run_available(read_stream(spark, source_dir, FEED_PAYLOADS), process, checkpoint_dir)


def feed_events_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{sink_dir}/events")
    return parts.groupBy("event_ts", "region").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("from_active").alias("from_active"),
        F.max("from_history").alias("from_history"),
    )


# Rate limiter ------------------------------------------------------------------------------

_DAY = 86_400 * 1_000_000
_REQUESTS = "request_id long, ts timestamp, client_key string, day int, batch_id int"
_DECISIONS = "request_id long, client_key string, ts timestamp, allowed boolean, remaining int, retry_after int, day int, batch_id int"


def _day(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY)).cast("int")


def rate_limit_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, limit: int = 60, window_seconds: int = 60
) -> None:
    """Decide requests per client as the log arrives, keeping every row however late.

    Each batch lands its rows, then re-decides the touched clients from the start
    of the day of their earliest new request. The limiter state entering that day
    is the set of requests admitted in the window before it, read from the
    current decisions, which earlier rows alone determine. Decisions are written
    per (client, day) and the view keeps the latest batch's decision.

    Requests and decisions lie in folders by day. A batch reads none from before the day
    that precedes its earliest request, so its cost depends on how late rows come and not on how
    long the stream has run.
    """
    w_us = window_seconds * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = rq.client_keys(batch).where(~F.col("exempt")).select("request_id", "ts", "client_key", _day("ts").alias("day"))
        write_batch(keyed, f"{sink_dir}/landed", batch_id, by="day")
        landed = read_batches(spark, f"{sink_dir}/landed", _REQUESTS)
        new = landed.where(F.col("batch_id") == batch_id)
        first_day = new.agg(F.min("day")).first()[0]
        if first_day is None:
            return
        starts = new.groupBy("client_key").agg(F.min("day").alias("first_day"))
        recent = landed.where(F.col("day") >= first_day).dropDuplicates(["request_id"])
        replay = recent.join(starts, "client_key").where("day >= first_day")
        rows = replay.select("request_id", "ts", "client_key", F.lit(False).alias("_seed"))
        if folder_exists(spark, f"{sink_dir}/decisions"):
            opening = F.col("first_day").cast("long") * _DAY
            before = _current_decisions(spark, sink_dir, first_day - 1 - w_us // _DAY).where("allowed").join(starts, "client_key")
            seed = before.where((F.unix_micros("ts") < opening) & (F.unix_micros("ts") >= opening - w_us))
            rows = rows.unionByName(seed.select("request_id", "ts", "client_key", F.lit(True).alias("_seed")))
        decided = ratelimit.rate_limit_decisions_seeded(rows, limit, window_seconds)
        write_batch(decided.withColumn("day", _day("ts")), f"{sink_dir}/decisions", batch_id, by="day")

    run_available(read_stream(spark, source_dir, REQUEST_LOG), process, checkpoint_dir)


def _current_decisions(spark: SparkSession, sink_dir: str, first_day: int | None = None) -> DataFrame:
    """The latest decision of every request, from ``first_day`` on if given."""
    decisions = read_batches(spark, f"{sink_dir}/decisions", _DECISIONS)
    if first_day is not None:
        decisions = decisions.where(F.col("day") >= first_day)
    return latest_per_key(decisions, ["client_key", "day"])


def rate_limit_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _current_decisions(spark, sink_dir).select("request_id", "client_key", "ts", "allowed", "remaining", "retry_after")


# Scoring ------------------------------------------------------------------------------------


def score_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    versions: DataFrame,
    promotions: DataFrame,
    models: DataFrame,
) -> None:
    """Score arriving request rows; a request batch split across micro-batches is
    rescored whole from the landed rows, and the view keeps the latest scoring."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumnRenamed("batch_id", "request_batch"), f"{sink_dir}/landed", batch_id)
        # Landed rows keep their request batch id under another name: the folder
        # partition column ``batch_id`` is the micro-batch.
        landed = read_batches(spark, f"{sink_dir}/landed").drop("batch_id").withColumnRenamed("request_batch", "batch_id")
        landed = landed.dropDuplicates(["score_id"])
        touched = spark.read.parquet(f"{sink_dir}/landed/batch_id={batch_id}").select(F.col("request_batch").alias("batch_id")).distinct()
        rows = landed.join(touched, "batch_id", "left_semi")
        scored = score_rows(rows, versions, promotions, models)
        write_batch(scored.withColumnRenamed("batch_id", "request_batch"), f"{sink_dir}/scores", batch_id)

    run_available(read_stream(spark, source_dir, SCORING_ROWS), process, checkpoint_dir)


def score_rows(rows: DataFrame, versions: DataFrame, promotions: DataFrame, models: DataFrame) -> DataFrame:
    """Check request rows and predict those of valid batches with ``scoring.scoring_models`` rows."""
    checked = scoring.check_rows(rows, promotions, versions)
    return scoring.predict_rows(checked, models).select(
        "score_id", "batch_id", "region", "model_name", "version", "status", "missing", "batch_ok", "prediction"
    )


def score_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    scores = read_batches(spark, f"{sink_dir}/scores").withColumnRenamed("batch_id", "micro_batch")
    newest = F.max("micro_batch").over(Window.partitionBy("request_batch"))
    return (
        scores.withColumn("_n", newest)
        .where(F.col("micro_batch") == F.col("_n"))
        .select(
            "score_id",
            F.col("request_batch").alias("batch_id"),
            "region",
            "model_name",
            "version",
            "status",
            "missing",
            "batch_ok",
            "prediction",
        )
    )


__all__ = [
    "hourly_counts_stream",
    "hourly_counts_view",
    "windowed_rates_stream",
    "windowed_rates_view",
    "feed_events_stream",
    "feed_events_view",
    "rate_limit_stream",
    "rate_limit_view",
    "score_stream",
    "score_view",
    "score_rows",
]
