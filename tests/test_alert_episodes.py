"""Alert episodes against a direct NumPy evaluation of the rules on the minute grid."""

import numpy as np

from alertcast.operators import alerting
from alertcast.operators.requests import LATENCY_BOUNDS
from alertcast.plans import service

MIN = 60_000_000


def brute_force(rows):
    """rows: (ts_micros, status, latency, n_predictions) of distinct requests."""
    ts = np.array([r[0] for r in rows], dtype=np.int64)
    lo = ts.min() - ts.min() % MIN
    hi = ts.max() - ts.max() % MIN + MIN
    ticks = np.arange(lo, hi + 1, MIN)
    idx = ((ts - lo) + MIN - 1) // MIN  # tick ceil(ts)
    n = len(ticks)

    def per_tick(weights):
        return np.bincount(idx, weights=weights, minlength=n)[:n]

    def window(a, k):
        c = np.concatenate([[0.0], np.cumsum(a)])
        i = np.arange(1, n + 1)
        return c[i] - c[np.maximum(i - k, 0)]

    status = [r[1] for r in rows]
    lat = [r[2] for r in rows]
    preds = np.array([r[3] or 0 for r in rows], dtype=float)
    w429 = window(per_tick(np.array([s == 429 for s in status], float)), 5)
    w401 = window(per_tick(np.array([s == 401 for s in status], float)), 5)
    wp = window(per_tick(preds), 60)
    cums = [window(per_tick(np.array([l is not None and l <= b for l in lat], float)), 5) for b in LATENCY_BOUNDS]
    p95 = np.full(n, np.nan)
    for t in range(n):
        total = cums[-1][t]
        if total <= 0:
            continue
        rank = 0.95 * total
        pb, pc = 0.0, 0.0
        for b, c in zip(LATENCY_BOUNDS, cums):
            if c[t] >= rank:
                p95[t] = 10.0 if b == float("inf") else pb + (b - pb) * (rank - pc) / (c[t] - pc)
                break
            pb, pc = b, c[t]
    conds = {
        "rate_limited": w429 > 10,
        "auth_failures": w401 > 5,
        "slow_p95": np.nan_to_num(p95, nan=0.0) > 1.0,
        "no_predictions": wp == 0,
    }
    out = set()
    for rule, d in alerting.RULES:
        c = conds[rule]
        firing = np.array([t >= d and c[t - d : t + 1].all() for t in range(n)])
        t = 0
        while t < n:
            if firing[t]:
                s = t
                while t < n and firing[t]:
                    t += 1
                out.add((rule, int(ticks[s]), int(ticks[t]) if t < n else None))
            else:
                t += 1
    return out


def test_episodes_match_direct_evaluation(spark, odd_dir):
    log = service.request_log(spark, odd_dir).dropDuplicates(["request_id"])
    from pyspark.sql import functions as F

    rows = [
        (r.us, r.status, r.latency_s, r.n_predictions)
        for r in log.select(F.unix_micros("ts").alias("us"), "status", "latency_s", "n_predictions").collect()
    ]
    want = brute_force(rows)
    got = {
        (r.rule, r.f, r.r)
        for r in alerting.alert_episodes(log)
        .select("rule", F.unix_micros("fired_at").alias("f"), F.unix_micros("resolved_at").alias("r"))
        .collect()
    }
    assert got == want

