"""DuckDB statements stating what the request-log jobs return (test checks)."""

_DISTINCT = "d AS (SELECT DISTINCT ON (request_id) * FROM request_log)"

CLIENT_KEYS = f"""
WITH {_DISTINCT}
SELECT request_id, timezone('UTC', ts) AS ts,
  CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' THEN trim(split_part(forwarded_for, ',', 1))
       WHEN remote_host IS NOT NULL AND remote_host <> '' THEN remote_host
       ELSE 'unknown' END AS client_key,
  path IN ('/health', '/metrics') AS exempt
FROM d
"""

REQUEST_COUNTERS = f"""
WITH {_DISTINCT}
SELECT method, path, status, count(*) AS requests, coalesce(sum(latency_s), 0) AS latency_sum,
  CASE WHEN status = 429 THEN count(*) ELSE 0 END AS rejected_429,
  CASE WHEN status = 401 THEN count(*) ELSE 0 END AS auth_failed_401
FROM d GROUP BY method, path, status
"""

PREDICTIONS_BY_MODEL = f"""
WITH {_DISTINCT}
SELECT model_name, count(*) AS requests, CAST(coalesce(sum(n_predictions), 0) AS BIGINT) AS predictions
FROM d WHERE model_name IS NOT NULL GROUP BY model_name
"""

# Default latency bucket bounds (seconds).
_BOUNDS = "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'Infinity'::DOUBLE]"

LATENCY_HISTOGRAM = f"""
WITH {_DISTINCT},
g AS (SELECT DISTINCT method, path FROM d WHERE latency_s IS NOT NULL),
b AS (SELECT unnest({_BOUNDS}) AS le)
SELECT g.method, g.path, b.le,
  (SELECT count(*) FROM d WHERE d.method = g.method AND d.path = g.path AND d.latency_s IS NOT NULL AND d.latency_s <= b.le) AS cumulative_count
FROM g CROSS JOIN b
"""

HISTOGRAM_P95_BY_ROUTE = f"""
WITH h AS ({LATENCY_HISTOGRAM}),
x AS (SELECT *, coalesce(lag(le) OVER w, 0) AS a, coalesce(lag(cumulative_count) OVER w, 0) AS p,
             max(cumulative_count) OVER (PARTITION BY method, path) AS total
      FROM h WINDOW w AS (PARTITION BY method, path ORDER BY le)),
f AS (SELECT *, row_number() OVER (PARTITION BY method, path ORDER BY le) AS r
      FROM x WHERE cumulative_count >= 0.95 * total)
SELECT method, path, total,
  CASE WHEN isinf(le) THEN 10.0 ELSE a + (le - a) * (0.95 * total - p) / (cumulative_count - p) END AS p95
FROM f WHERE r = 1 AND total > 0
"""

WINDOWED_RATES = f"""
WITH {_DISTINCT}
SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS window_start,
  status, count(*) AS requests, count(*) / 300.0 AS rate_per_s,
  CAST(coalesce(sum(n_predictions), 0) AS BIGINT) AS predictions
FROM d GROUP BY 1, status
"""

# Nearest-rank percentile: zero-based index round-half-even(q/100 * (n - 1)).
_PCT = """
ranked AS (SELECT path, latency_s, row_number() OVER (PARTITION BY path ORDER BY latency_s) - 1 AS i,
                  count(*) OVER (PARTITION BY path) AS n FROM lat)
SELECT path, any_value(n) AS n,
  max(CASE WHEN i = round_even(0.5 * (n - 1), 0) THEN latency_s END) AS p50,
  max(CASE WHEN i = round_even(0.95 * (n - 1), 0) THEN latency_s END) AS p95,
  max(CASE WHEN i = round_even(0.99 * (n - 1), 0) THEN latency_s END) AS p99
FROM ranked GROUP BY path
"""

LATENCY_PERCENTILES = f"""
WITH {_DISTINCT},
lat AS (SELECT path, latency_s FROM d WHERE latency_s IS NOT NULL
        UNION ALL SELECT '*', latency_s FROM d WHERE latency_s IS NOT NULL),
{_PCT}
"""

SLO_REPORT = f"""
WITH {_DISTINCT},
allp AS (SELECT path, status FROM d UNION ALL SELECT '*', status FROM d),
c AS (SELECT path, count(*) AS total, count_if(status IS NULL OR status >= 400) AS failed FROM allp GROUP BY path),
p AS ({LATENCY_PERCENTILES}),
j AS (SELECT c.path, c.total, c.failed, CASE WHEN c.total > 0 THEN c.failed / c.total ELSE 0 END AS error_rate,
             coalesce(p.p95, 0) AS p95 FROM c LEFT JOIN p USING (path))
SELECT path, total, failed, error_rate, p95, p95 <= 0.5 AND error_rate <= 0.01 AS passed,
  CASE WHEN p95 <= 0.5 AND error_rate <= 0.01 THEN ['All SLO targets met.']
       ELSE list_filter([CASE WHEN p95 > 0.5 THEN 'p95 latency ' || printf('%.3f', p95) || 's exceeds SLO 0.500s' END,
                         CASE WHEN error_rate > 0.01 THEN 'error rate ' || printf('%.3f', error_rate) || ' exceeds SLO 0.010' END],
                        lambda x: x IS NOT NULL) END AS reasons
FROM j
"""

DAILY_SLO_BY_PATH = f"""
WITH {_DISTINCT},
dd AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, path, status, latency_s FROM d),
c AS (SELECT day, path, count(*) AS total, count_if(status IS NULL OR status >= 400) AS failed FROM dd GROUP BY day, path),
r AS (SELECT day, path, latency_s, row_number() OVER (PARTITION BY day, path ORDER BY latency_s) - 1 AS i,
             count(*) OVER (PARTITION BY day, path) AS n FROM dd WHERE latency_s IS NOT NULL),
p AS (SELECT day, path, max(CASE WHEN i = round_even(0.95 * (n - 1), 0) THEN latency_s END) AS p95 FROM r GROUP BY day, path)
SELECT c.day, c.path, c.total, c.failed, c.failed / c.total AS error_rate, coalesce(p.p95, 0) AS p95,
  coalesce(p.p95, 0) <= 0.5 AND c.failed / c.total <= 0.01 AS passed
FROM c LEFT JOIN p USING (day, path)
"""
