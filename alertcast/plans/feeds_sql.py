"""DuckDB statements stating what the feed jobs return (test checks)."""

_RECORDS = """
j AS (SELECT payload_id, fetched_at, endpoint,
             CASE WHEN http_status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS v
      FROM feed_payloads),
a AS (SELECT payload_id, fetched_at, endpoint,
             CASE WHEN json_type(v) = 'ARRAY' THEN v
                  WHEN json_type(json_extract(v, '$.alerts')) = 'ARRAY' THEN json_extract(v, '$.alerts')
                  WHEN json_type(json_extract(v, '$.data')) = 'ARRAY' THEN json_extract(v, '$.data')
                  WHEN json_type(json_extract(v, '$.items')) = 'ARRAY' THEN json_extract(v, '$.items') END AS arr
      FROM j),
e AS (SELECT payload_id, fetched_at, endpoint, i AS position, json_extract(arr, '$[' || i || ']') AS e
      FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM a WHERE arr IS NOT NULL)),
rec AS (SELECT payload_id, fetched_at, endpoint, CAST(position AS INTEGER) AS position,
               TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id,
               json_extract_string(e, '$.location_title') AS location_title,
               json_extract_string(e, '$.location_type') AS location_type,
               json_extract_string(e, '$.location_oblast') AS location_oblast,
               json_extract_string(e, '$.started_at') AS started_at,
               json_extract_string(e, '$.finished_at') AS finished_at,
               json_extract_string(e, '$.alert_type') AS alert_type
        FROM e WHERE json_type(e) = 'OBJECT'),
norm AS (SELECT payload_id, fetched_at, endpoint, position, id AS alert_id,
                timezone('UTC', TRY_CAST(nullif(started_at, '') AS TIMESTAMPTZ)) AS event_ts,
                coalesce(nullif(location_oblast, ''), nullif(location_title, '')) AS region
         FROM rec WHERE alert_type = 'air_raid')
"""

PARSE_FEED_PAYLOADS = f"""
WITH {_RECORDS}
SELECT payload_id, position, id, location_title, location_type, location_oblast, started_at, finished_at, alert_type
FROM rec
"""

NORMALIZE_FEED_ALERTS = f"""
WITH {_RECORDS}
SELECT payload_id, position, alert_id, event_ts, region FROM norm
WHERE event_ts IS NOT NULL AND region IS NOT NULL
"""

MERGE_FEED_HISTORY = f"""
WITH {_RECORDS},
h AS (SELECT * FROM norm WHERE event_ts IS NOT NULL AND region IS NOT NULL AND endpoint = 'history')
SELECT event_ts, region, arg_min(alert_id, (fetched_at, payload_id, position)) AS alert_id,
       arg_min(payload_id, (fetched_at, payload_id, position)) AS payload_id, count(*) AS n_copies
FROM h GROUP BY event_ts, region
"""

INGEST_FEED_JOB = f"""
WITH {_RECORDS},
h AS (SELECT * FROM norm WHERE event_ts IS NOT NULL AND region IS NOT NULL)
SELECT event_ts, region, timezone('UTC', min(fetched_at)) AS first_seen,
       bool_or(endpoint = 'active') AS from_active, bool_or(endpoint = 'history') AS from_history
FROM h GROUP BY event_ts, region
"""

FEED_FETCH_SUMMARY = f"""
WITH {_RECORDS},
n AS (SELECT payload_id, count(*) AS k FROM rec GROUP BY payload_id)
SELECT p.endpoint, p.area_uid, ar.title, count(*) AS requests,
  count_if(p.http_status <> 200) AS failed, count_if(p.attempt > 1) AS retried,
  count_if(a.arr IS NOT NULL) AS usable, CAST(coalesce(sum(n.k), 0) AS BIGINT) AS records,
  count_if(a.arr IS NOT NULL) = 0 AS all_failed
FROM feed_payloads p JOIN a USING (payload_id) LEFT JOIN n USING (payload_id) LEFT JOIN areas ar USING (area_uid)
GROUP BY p.endpoint, p.area_uid, ar.title
"""
