import math
from collections import deque

import pytest
from pyspark.sql import functions as F

from alertcast.operators import ratelimit
from alertcast.plans import service as M
from alertcast.plans import service_sql as S
from tests.oracle import assert_matches_sql

CASES = [
    (M.keys, S.CLIENT_KEYS),
    (M.counters, S.REQUEST_COUNTERS),
    (M.model_predictions, S.PREDICTIONS_BY_MODEL),
    (M.histogram, S.LATENCY_HISTOGRAM),
    (M.route_p95, S.HISTOGRAM_P95_BY_ROUTE),
    (M.rates, S.WINDOWED_RATES),
    (M.percentiles, S.LATENCY_PERCENTILES),
    (M.slo, S.SLO_REPORT),
    (M.slo_by_day, S.DAILY_SLO_BY_PATH),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), sql, odd_dir)


def brute_force_limiter(rows, limit, window):
    """Straight per-client replay over the whole history, no bursts."""
    out = {}
    by_client = {}
    for rid, ts, key in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        by_client.setdefault(key, []).append((ts, rid))
    for key, reqs in by_client.items():
        q = deque()
        for ts, rid in reqs:
            while q and ts - q[0] >= window:
                q.popleft()
            if len(q) < limit:
                q.append(ts)
                out[rid] = (True, limit - len(q), 0)
            else:
                out[rid] = (False, 0, max(1, math.floor(window - (ts - q[0])) + 1))
    return out


def test_limiter_example_from_the_service(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(i + 1, t0 + dt.timedelta(seconds=s), "c") for i, s in enumerate([0, 1, 2, 60])]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, client_key string")
    got = {r.request_id: (r.allowed, r.remaining, r.retry_after) for r in ratelimit.rate_limit_decisions(df, 2, 60).collect()}
    # At 60 s the first entry has expired but the one from 1 s still holds a slot.
    assert got == {1: (True, 1, 0), 2: (True, 0, 0), 3: (False, 0, 59), 4: (True, 0, 0)}


def test_limiter_equals_brute_force_on_dense_bursts(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows, rid = [], 0
    for client in ["hot", "a", "b"]:
        t = 0.0
        for _ in range(400 if client == "hot" else 60):
            t += rnd.choice([0.0, 0.2, 0.5, 1.0, 3.0, 61.0, 3700.0])
            rid += 1
            rows.append((rid, t0 + dt.timedelta(microseconds=int(t * 1e6)), client))
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, client_key string")
    got = {r.request_id: (r.allowed, r.remaining, r.retry_after) for r in ratelimit.rate_limit_decisions(df, 5, 60).collect()}
    secs = [(r, (ts - t0).total_seconds(), k) for r, ts, k in rows]
    assert got == brute_force_limiter(secs, 5, 60)


def test_limiter_on_log_matches_brute_force(spark, odd_dir):
    keys = M.keys(spark, odd_dir).where(~F.col("exempt")).collect()
    t0 = min(r.ts for r in keys)
    rows = [(r.request_id, (r.ts - t0) / __import__("datetime").timedelta(microseconds=1) / 1e6, r.client_key) for r in keys]
    want = brute_force_limiter(rows, 60, 60)
    got = {r.request_id: (r.allowed, r.remaining, r.retry_after) for r in M.limiter_decisions(spark, odd_dir).collect()}
    assert got == want


def test_approximate_quantiles_stay_in_rank_band(spark, small_dir):
    approx = {(r.day, r.path): r for r in M.approx_daily_quantiles(spark, small_dir).collect()}
    lat = (
        M.request_log(spark, small_dir).dropDuplicates(["request_id"]).where("latency_s IS NOT NULL")
        .select(F.to_date("ts").alias("day"), "path", "latency_s").collect()
    )
    groups = {}
    for r in lat:
        groups.setdefault((r.day, r.path), []).append(r.latency_s)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[key].n == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = getattr(approx[key], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            band = max(1.0, 0.01 * n)
            assert any(abs(r - q * n) <= band for r in ranks), (key, q, v)


def test_approximate_distinct_clients_within_five_percent(spark, small_dir):
    exact = {
        r.hour: r.c
        for r in M.keys(spark, small_dir)
        .groupBy(F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count_distinct("client_key").alias("c"))
        .collect()
    }
    for r in M.approx_clients_per_hour(spark, small_dir).collect():
        c = exact[r.hour]
        assert math.floor(c * 0.95) <= r.approx_clients <= math.ceil(c * 1.05)
