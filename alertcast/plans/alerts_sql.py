"""DuckDB statements stating what the alert-series jobs return, used by the tests
as an independent check. Tables are visible as views under their own names.
Instants are returned as naive UTC timestamps.
"""

# Accepted wall-time text, parsed as Europe/Kyiv wall clock; a skipped wall time is
# unusable and a repeated one takes the earlier (summer-time) instant.
ANNOTATED_ALERT_ROWS = r"""
parsed AS (
  SELECT row_id, "timestamp" AS ts_text, region, location, alert_type,
         CASE WHEN regexp_full_match(trim("timestamp"),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(trim("timestamp"), 'T', ' ') AS TIMESTAMP) END AS wall
  FROM alert_rows
),
zoned AS (
  SELECT *, timezone('Europe/Kyiv', wall) AS i0 FROM parsed
),
annotated AS (
  SELECT row_id, ts_text, region, location, alert_type, wall,
         wall IS NOT NULL AND timezone('Europe/Kyiv', i0) <> wall AS skipped,
         CASE
           WHEN wall IS NULL OR timezone('Europe/Kyiv', i0) <> wall THEN NULL
           WHEN timezone('Europe/Kyiv', i0 - INTERVAL 1 HOUR) = wall
             THEN timezone('UTC', i0 - INTERVAL 1 HOUR)
           ELSE timezone('UTC', i0)
         END AS event_ts
  FROM zoned
),
clean AS (
  SELECT DISTINCT ON (row_id) row_id, event_ts, region, location, alert_type
  FROM annotated
  WHERE event_ts IS NOT NULL AND region IS NOT NULL AND region <> ''
)
"""

CLEAN_ALERT_EVENTS = f"WITH {ANNOTATED_ALERT_ROWS} SELECT * FROM clean"

EVENT_CONTRACT_REPORT = f"""
WITH {ANNOTATED_ALERT_ROWS},
dups AS (
  SELECT count(*) AS c FROM annotated
  WHERE event_ts IS NOT NULL AND region IS NOT NULL AND region <> ''
  GROUP BY event_ts, region HAVING count(*) > 1
),
v AS (
  SELECT 'nulls' AS "check", 'timestamp' AS "column", count_if(ts_text IS NULL) AS violations FROM annotated
  UNION ALL SELECT 'nulls', 'region', count_if(region IS NULL) FROM annotated
  UNION ALL SELECT 'empty', 'region', count_if(region IS NOT NULL AND trim(region) = '') FROM annotated
  UNION ALL SELECT 'unparseable', 'timestamp', count_if(ts_text IS NOT NULL AND event_ts IS NULL) FROM annotated
  UNION ALL SELECT 'duplicates', 'timestamp+region', coalesce(sum(c), 0) FROM dups
)
SELECT "check", "column", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""

DUPLICATE_EVENT_KEYS = f"""
WITH {ANNOTATED_ALERT_ROWS}
SELECT event_ts, region, count(*) AS rows, count(DISTINCT row_id) AS distinct_row_ids
FROM annotated
WHERE event_ts IS NOT NULL AND region IS NOT NULL AND region <> ''
GROUP BY event_ts, region HAVING count(*) > 1
"""

AMBIGUOUS_WALL_TIMES = f"""
WITH {ANNOTATED_ALERT_ROWS}
SELECT DISTINCT row_id, wall AS wall_time,
       CASE WHEN skipped THEN 'skipped' ELSE 'repeated' END AS kind
FROM annotated
WHERE wall IS NOT NULL AND (skipped OR timezone('Europe/Kyiv', timezone('Europe/Kyiv', wall) - INTERVAL 1 HOUR) = wall)
"""

QUARANTINE = f"""
WITH {ANNOTATED_ALERT_ROWS}
SELECT DISTINCT row_id, ts_text AS "timestamp", region,
  CASE WHEN ts_text IS NULL OR trim(ts_text) = '' THEN 'missing_time'
       WHEN wall IS NULL THEN 'bad_time'
       WHEN skipped THEN 'dst_gap'
       ELSE 'missing_region' END AS reason
FROM annotated
WHERE event_ts IS NULL OR region IS NULL OR region = ''
"""

_BUCKETED = f"""{ANNOTATED_ALERT_ROWS},
b AS (SELECT *, date_trunc('hour', event_ts) AS bucket FROM clean)"""

HOURLY_COUNTS_GLOBAL = f"""
WITH {_BUCKETED},
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM b),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket)
SELECT spine.bucket, CAST(coalesce(n, 0) AS BIGINT) AS alert_count
FROM spine LEFT JOIN c USING (bucket)
"""

HOURLY_COUNTS_BY_REGION = f"""
WITH {_BUCKETED},
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM b),
regions AS (SELECT DISTINCT region FROM b),
c AS (SELECT region, bucket, count(*) AS n FROM b GROUP BY region, bucket)
SELECT r.region, s.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS alert_count
FROM regions r CROSS JOIN spine s LEFT JOIN c ON c.region = r.region AND c.bucket = s.bucket
"""

HOURLY_COUNTS_UNION_SPINE = f"""
WITH {_BUCKETED},
spans AS (SELECT region, min(bucket) AS lo, max(bucket) AS hi FROM b GROUP BY region),
u AS (SELECT DISTINCT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket FROM spans),
c AS (SELECT region, bucket, count(*) AS n FROM b GROUP BY region, bucket)
SELECT s.region, u.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS alert_count
FROM spans s CROSS JOIN u LEFT JOIN c ON c.region = s.region AND c.bucket = u.bucket
"""

DAILY_COUNTS_BY_REGION = f"""
WITH {ANNOTATED_ALERT_ROWS},
d AS (SELECT region, CAST(timezone('Europe/Kyiv', timezone('UTC', event_ts)) AS DATE) AS local_date FROM clean),
spine AS (SELECT CAST(unnest(generate_series(CAST(min(local_date) AS TIMESTAMP), CAST(max(local_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS local_date FROM d),
regions AS (SELECT DISTINCT region FROM d),
c AS (SELECT region, local_date, count(*) AS n FROM d GROUP BY region, local_date)
SELECT r.region, s.local_date, CAST(coalesce(c.n, 0) AS BIGINT) AS alert_count,
  CAST(epoch(timezone('Europe/Kyiv', CAST(s.local_date + 1 AS TIMESTAMP))
           - timezone('Europe/Kyiv', CAST(s.local_date AS TIMESTAMP))) / 3600 AS INTEGER) AS hours_in_day
FROM regions r CROSS JOIN spine s LEFT JOIN c ON c.region = r.region AND c.local_date = s.local_date
"""

HOURLY_COUNTS_BY_LOCATION = f"""
WITH {_BUCKETED},
spans AS (SELECT location, min(bucket) AS lo, max(bucket) AS hi FROM b WHERE location IS NOT NULL GROUP BY location),
g AS (SELECT location, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket FROM spans),
c AS (SELECT location, bucket, count(*) AS n FROM b WHERE location IS NOT NULL GROUP BY location, bucket)
SELECT g.location, g.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS alert_count
FROM g LEFT JOIN c USING (location, bucket)
"""

EVENT_PROFILE = f"""
WITH {ANNOTATED_ALERT_ROWS}
SELECT count(*) AS n_events, min(event_ts) AS first_event, max(event_ts) AS last_event,
       count(DISTINCT region) AS n_regions, count(DISTINCT location) AS n_locations
FROM clean
"""

REGION_FREQUENCIES = f"""
WITH {ANNOTATED_ALERT_ROWS},
c AS (SELECT region, count(*) AS n_events FROM clean GROUP BY region)
SELECT region, n_events,
  CAST(row_number() OVER (ORDER BY n_events DESC, encode(region)) AS INTEGER) AS rank
FROM c
"""

_GLOBAL_SERIES = f"""{_BUCKETED},
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM b),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket),
g AS (SELECT spine.bucket, CAST(coalesce(n, 0) AS DOUBLE) AS y FROM spine LEFT JOIN c USING (bucket))"""

CALENDAR_FEATURES = f"""
WITH {_GLOBAL_SERIES}
SELECT bucket, CAST(y AS BIGINT) AS alert_count,
  CAST(hour(timezone('Europe/Kyiv', timezone('UTC', bucket))) AS INTEGER) AS hour,
  CAST(isodow(timezone('Europe/Kyiv', timezone('UTC', bucket))) - 1 AS INTEGER) AS day_of_week,
  CAST(isodow(timezone('Europe/Kyiv', timezone('UTC', bucket))) >= 6 AS INTEGER) AS is_weekend
FROM g
"""

FEATURE_MATRIX_GLOBAL = f"""
WITH {_GLOBAL_SERIES},
f AS (
  SELECT bucket, y AS alert_count,
    CAST(hour(timezone('Europe/Kyiv', timezone('UTC', bucket))) AS INTEGER) AS hour,
    CAST(isodow(timezone('Europe/Kyiv', timezone('UTC', bucket))) - 1 AS INTEGER) AS day_of_week,
    CAST(isodow(timezone('Europe/Kyiv', timezone('UTC', bucket))) >= 6 AS INTEGER) AS is_weekend,
    lag(y, 1) OVER (ORDER BY bucket) AS alert_count_lag_1,
    lag(y, 24) OVER (ORDER BY bucket) AS alert_count_lag_24
  FROM g
)
SELECT * FROM f WHERE alert_count_lag_24 IS NOT NULL AND alert_count_lag_1 IS NOT NULL
"""

FEATURE_MEANS_GLOBAL = f"""
WITH m AS ({FEATURE_MATRIX_GLOBAL})
SELECT * FROM (
  SELECT 'alert_count' AS feature, avg(alert_count) AS mean FROM m
  UNION ALL SELECT 'hour', avg(hour) FROM m
  UNION ALL SELECT 'day_of_week', avg(day_of_week) FROM m
  UNION ALL SELECT 'is_weekend', avg(is_weekend) FROM m
) WHERE mean IS NOT NULL
"""

_REGIONAL_SERIES = f"""{_BUCKETED},
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM b),
regions AS (SELECT DISTINCT region FROM b),
c AS (SELECT region, bucket, count(*) AS n FROM b GROUP BY region, bucket),
p AS (SELECT r.region, s.bucket, CAST(coalesce(c.n, 0) AS DOUBLE) AS y
      FROM regions r CROSS JOIN spine s LEFT JOIN c ON c.region = r.region AND c.bucket = s.bucket)"""

LAG_FEATURES_BY_REGION = f"""
WITH {_REGIONAL_SERIES}
SELECT region, bucket, y AS alert_count,
  lag(y, 1) OVER (PARTITION BY region ORDER BY bucket) AS alert_count_lag_1,
  lag(y, 24) OVER (PARTITION BY region ORDER BY bucket) AS alert_count_lag_24
FROM p
"""

CHRONOLOGICAL_SPLIT_BY_REGION = f"""
WITH {_REGIONAL_SERIES},
q AS (SELECT region, bucket, row_number() OVER (PARTITION BY region ORDER BY bucket) AS position,
             count(*) OVER (PARTITION BY region) AS n FROM p)
SELECT region, bucket, CAST(position AS INTEGER) AS position,
       position <= floor(CAST(n AS DOUBLE) * 0.8) AS is_train
FROM q
"""

# Errors of a holdout: mape divides by the actual, or by 1 where it is 0.
_ERRORS = """count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  100 * avg(abs((y - p) / CASE WHEN y = 0 THEN 1 ELSE y END)) AS mape"""

SEASONAL_NAIVE_BACKTEST_GLOBAL = f"""
WITH {_GLOBAL_SERIES},
q AS (SELECT y, lag(y, 24) OVER (ORDER BY bucket) AS p,
             row_number() OVER (ORDER BY bucket) AS pos, count(*) OVER () AS n FROM g)
SELECT 'seasonal_naive' AS model, {_ERRORS}
FROM q WHERE pos > floor(CAST(n AS DOUBLE) * 0.8)
"""

SEASONAL_NAIVE_BACKTEST_BY_REGION = f"""
WITH {_REGIONAL_SERIES},
q AS (SELECT region, y, lag(y, 24) OVER (PARTITION BY region ORDER BY bucket) AS p,
             row_number() OVER (PARTITION BY region ORDER BY bucket) AS pos,
             count(*) OVER (PARTITION BY region) AS n,
             sum(y) OVER (PARTITION BY region) AS total FROM p)
SELECT region, {_ERRORS}
FROM q WHERE pos > floor(CAST(n AS DOUBLE) * 0.8) AND total > 0
GROUP BY region
"""

SEASONAL_NAIVE_BACKTEST_BY_LOCATION = f"""
WITH s AS ({HOURLY_COUNTS_BY_LOCATION}),
q AS (SELECT location, CAST(alert_count AS DOUBLE) AS y,
             lag(CAST(alert_count AS DOUBLE), 24) OVER (PARTITION BY location ORDER BY bucket) AS p,
             row_number() OVER (PARTITION BY location ORDER BY bucket) AS pos,
             count(*) OVER (PARTITION BY location) AS n FROM s)
SELECT location, {_ERRORS}
FROM q WHERE pos > floor(CAST(n AS DOUBLE) * 0.8) AND floor(CAST(n AS DOUBLE) * 0.8) >= 24
GROUP BY location
"""

AR1_BACKTEST = f"""
WITH {_REGIONAL_SERIES},
allp AS (
  SELECT '__global__' AS series, bucket, y FROM (SELECT bucket, sum(y) AS y FROM p GROUP BY bucket)
  UNION ALL SELECT region, bucket, y FROM p
),
q AS (SELECT series, y, lag(y) OVER (PARTITION BY series ORDER BY bucket) AS y1,
             row_number() OVER (PARTITION BY series ORDER BY bucket) AS pos,
             count(*) OVER (PARTITION BY series) AS n FROM allp),
t AS (SELECT *, CAST(floor(CAST(n AS DOUBLE) * 0.8) AS BIGINT) AS tr FROM q),
fit AS (
  SELECT series,
    sum(CASE WHEN pos <= tr AND pos >= 2 THEN y * y1 END) / sum(CASE WHEN pos <= tr AND pos >= 2 THEN y1 * y1 END) AS phi,
    max(CASE WHEN pos = tr THEN y END) AS y_last, max(tr) AS tr
  FROM t GROUP BY series
  HAVING max(tr) >= 3 AND sum(CASE WHEN pos <= tr AND pos >= 2 THEN y1 * y1 END) <> 0
),
h AS (SELECT t.series, fit.phi, t.y, fit.y_last * pow(fit.phi, t.pos - fit.tr) AS p
      FROM t JOIN fit USING (series) WHERE t.pos > fit.tr)
SELECT series, any_value(phi) AS phi, {_ERRORS} FROM h GROUP BY series
"""

SEASONAL_NAIVE_FORECAST_AHEAD = f"""
WITH {_REGIONAL_SERIES},
last AS (SELECT max(bucket) AS lb FROM p),
steps AS (SELECT unnest(range(1, 49)) AS step),
r AS (SELECT DISTINCT region FROM p)
SELECT r.region, CAST(steps.step AS INTEGER) AS step, last.lb + steps.step * INTERVAL 1 HOUR AS bucket,
  CASE WHEN steps.step <= 24 THEN p.y END AS prediction
FROM r CROSS JOIN steps CROSS JOIN last
LEFT JOIN p ON p.region = r.region AND p.bucket = last.lb + (steps.step - 24) * INTERVAL 1 HOUR
"""
