"""Request-log analytics of the scoring service: client keys, counters, latency
histograms, percentiles, SLO checks, windowed rates and alert episodes.

Every function takes a request log ``(request_id, ts, method, path, status,
latency_s, forwarded_for, remote_host, model_name, n_predictions)``; rows
logged twice share a ``request_id`` and are dropped by :func:`distinct_requests`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertcast.functions.metrics import fixed
from alertcast.functions.time import MICROS_PER_SECOND, floor_instant
from alertcast.operators.quantiles import nearest_rank_quantiles

EXEMPT_PATHS = ("/health", "/metrics")
# Default cumulative latency bucket bounds (seconds) of the service histogram.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))
ALL_PATHS = "*"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id`` (duplicated log lines are identical copies)."""
    return log.dropDuplicates(["request_id"])


def client_key(forwarded_for: Column, remote_host: Column) -> Column:
    """First ``X-Forwarded-For`` entry (trimmed), else the peer host, else ``unknown``."""
    first = F.trim(F.substring_index(forwarded_for, ",", 1))
    return (
        F.when(forwarded_for.isNotNull() & (forwarded_for != ""), first)
        .when(remote_host.isNotNull() & (remote_host != ""), remote_host)
        .otherwise(F.lit("unknown"))
    )


def client_keys(log: DataFrame, exempt_paths: Sequence[str] = EXEMPT_PATHS) -> DataFrame:
    """``request_id, ts, client_key, exempt`` per distinct request."""
    return distinct_requests(log).select(
        "request_id",
        "ts",
        client_key(F.col("forwarded_for"), F.col("remote_host")).alias("client_key"),
        F.col("path").isin(*exempt_paths).alias("exempt"),
    )


def request_counters(log: DataFrame) -> DataFrame:
    """Requests and summed latency per (method, path, status), with 429 and 401 totals."""
    reqs = distinct_requests(log)
    agg = reqs.groupBy("method", "path", "status").agg(
        F.count("*").alias("requests"),
        F.coalesce(F.sum("latency_s"), F.lit(0.0)).alias("latency_sum"),
    )
    return agg.withColumns(
        {
            "rejected_429": F.when(F.col("status") == 429, F.col("requests")).otherwise(F.lit(0)).cast("bigint"),
            "auth_failed_401": F.when(F.col("status") == 401, F.col("requests")).otherwise(F.lit(0)).cast("bigint"),
        }
    )


def predictions_by_model(log: DataFrame) -> DataFrame:
    """Requests and predictions served per model."""
    return (
        distinct_requests(log)
        .where(F.col("model_name").isNotNull())
        .groupBy("model_name")
        .agg(
            F.count("*").alias("requests"),
            F.coalesce(F.sum("n_predictions"), F.lit(0)).cast("bigint").alias("predictions"),
        )
    )


def _bound_name(i: int) -> str:
    return f"le_{i}"


def latency_histogram(log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative counts ``latency_s <= le`` per (method, path) and bound, from one
    aggregate pass (one conditional count per bound), stacked into rows."""
    reqs = distinct_requests(log).where(F.col("latency_s").isNotNull())
    lat = F.col("latency_s")
    wide = reqs.groupBy("method", "path").agg(
        *[F.count_if(lat <= F.lit(b)).alias(_bound_name(i)) for i, b in enumerate(bounds)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(_bound_name(i)).alias("c")) for i, b in enumerate(bounds)])
    )
    return wide.select("method", "path", stacked.alias("h")).select(
        "method", "path", F.col("h.le").alias("le"), F.col("h.c").cast("bigint").alias("cumulative_count")
    )


def interpolated_quantile(cum_counts: Sequence[Column], bounds: Sequence[float], q: float = 0.95) -> Column:
    """Quantile estimate from cumulative bucket counts by linear interpolation in the
    first bucket reaching rank ``q * total``; the largest finite bound when that
    bucket is the open one; NULL when the total is 0."""
    total = cum_counts[-1]
    rank = F.lit(q) * total
    finite = [b for b in bounds if b != float("inf")]
    expr = None
    prev_b, prev_c = F.lit(0.0), F.lit(0).cast("bigint")
    for b, c in zip(bounds, cum_counts):
        if b == float("inf"):
            value = F.lit(finite[-1])
        else:
            value = prev_b + (F.lit(b) - prev_b) * (rank - prev_c) / (c - prev_c)
        cond = c >= rank
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        prev_b, prev_c = F.lit(b), c
    return F.when(total > 0, expr)


def histogram_quantile_by_route(histogram: DataFrame, q: float = 0.95) -> DataFrame:
    """``method, path, total, p95`` from a cumulative histogram (rows per bound)."""
    bounds = list(LATENCY_BOUNDS)
    wide = histogram.groupBy("method", "path").agg(
        *[F.max(F.when(F.col("le") == F.lit(b), F.col("cumulative_count"))).alias(_bound_name(i)) for i, b in enumerate(bounds)]
    )
    cums = [F.coalesce(F.col(_bound_name(i)), F.lit(0)) for i in range(len(bounds))]
    return wide.select(
        "method",
        "path",
        cums[-1].cast("bigint").alias("total"),
        interpolated_quantile(cums, bounds, q).alias("p95"),
    ).where(F.col("total") > 0)


def windowed_rates(log: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Tumbling-window request counts per status, rate per second and predictions."""
    reqs = distinct_requests(log)
    start = floor_instant(F.col("ts"), window_seconds * MICROS_PER_SECOND)
    return (
        reqs.groupBy(start.alias("window_start"), "status")
        .agg(
            F.count("*").alias("requests"),
            F.coalesce(F.sum("n_predictions"), F.lit(0)).cast("bigint").alias("predictions"),
        )
        .withColumn("rate_per_s", F.col("requests") / F.lit(float(window_seconds)))
        .select("window_start", "status", "requests", "rate_per_s", "predictions")
    )


def latency_percentiles(log: DataFrame, qs: Sequence[float] = (50, 95, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per path and over all paths (path ``*``)."""
    reqs = distinct_requests(log).select("path", "latency_s").where(F.col("latency_s").isNotNull())
    both = reqs.unionByName(reqs.withColumn("path", F.lit(ALL_PATHS)))
    return nearest_rank_quantiles(both, ["path"], "latency_s", qs, ["p50", "p95", "p99"])


def _failed(status: Column) -> Column:
    return status.isNull() | (status >= 400)


def slo_report(log: DataFrame, p95_max: float = 0.5, max_error_rate: float = 0.01) -> DataFrame:
    """Per path and overall: totals, error rate, exact p95, pass flag and reasons."""
    reqs = distinct_requests(log).select("path", "status", "latency_s")
    both = reqs.unionByName(reqs.withColumn("path", F.lit(ALL_PATHS)))
    counts = both.groupBy("path").agg(
        F.count("*").alias("total"), F.count_if(_failed(F.col("status"))).alias("failed")
    )
    p95 = nearest_rank_quantiles(both, ["path"], "latency_s", [95], ["p95"]).select("path", "p95")
    out = counts.join(p95, "path", "left").withColumns(
        {
            "failed": F.col("failed").cast("bigint"),
            "error_rate": F.when(F.col("total") > 0, F.col("failed") / F.col("total")).otherwise(F.lit(0.0)),
            "p95": F.coalesce(F.col("p95"), F.lit(0.0)),
        }
    )
    p95_bad = F.col("p95") > F.lit(p95_max)
    err_bad = F.col("error_rate") > F.lit(max_error_rate)
    reasons = F.array_compact(
        F.array(
            F.when(p95_bad, F.concat(F.lit("p95 latency "), fixed(F.col("p95"), 3), F.lit(f"s exceeds SLO {p95_max:.3f}s"))),
            F.when(err_bad, F.concat(F.lit("error rate "), fixed(F.col("error_rate"), 3), F.lit(f" exceeds SLO {max_error_rate:.3f}"))),
        )
    )
    passed = ~p95_bad & ~err_bad
    return out.select(
        "path",
        "total",
        "failed",
        "error_rate",
        "p95",
        passed.alias("passed"),
        F.when(passed, F.array(F.lit("All SLO targets met."))).otherwise(reasons).alias("reasons"),
    )


def daily_slo(log: DataFrame, p95_max: float = 0.5, max_error_rate: float = 0.01) -> DataFrame:
    """Per UTC day and path: volume, error rate, exact p95 and pass flag."""
    reqs = distinct_requests(log).select(utc_day(F.col("ts")).alias("day"), "path", "status", "latency_s")
    counts = reqs.groupBy("day", "path").agg(
        F.count("*").alias("total"), F.count_if(_failed(F.col("status"))).cast("bigint").alias("failed")
    )
    p95 = nearest_rank_quantiles(reqs, ["day", "path"], "latency_s", [95], ["p95"]).select("day", "path", "p95")
    out = counts.join(p95, ["day", "path"], "left").withColumns(
        {
            "error_rate": F.col("failed") / F.col("total"),
            "p95": F.coalesce(F.col("p95"), F.lit(0.0)),
        }
    )
    passed = (F.col("p95") <= p95_max) & (F.col("error_rate") <= max_error_rate)
    return out.select("day", "path", "total", "failed", "error_rate", "p95", passed.alias("passed"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    from alertcast.functions.time import utc_wall

    return F.to_date(utc_wall(ts))
