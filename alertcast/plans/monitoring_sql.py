"""DuckDB statements stating what the registry and monitoring jobs return (test checks)."""



_DV = "dv AS (SELECT DISTINCT ON (model_name, version) * FROM model_versions)"

NORMALIZE_VERSION_METRICS = f"""
WITH {_DV}
SELECT model_name, version, list_contains(map_keys(metrics), 'best_mae') AS tuned,
  CASE WHEN list_contains(map_keys(metrics), 'best_mae') THEN metrics['best_mae'] ELSE metrics['mae'] END AS mae,
  CASE WHEN list_contains(map_keys(metrics), 'best_mae') THEN coalesce(metrics['best_rmse'], metrics['best_mae']) ELSE metrics['rmse'] END AS rmse,
  CASE WHEN list_contains(map_keys(metrics), 'best_mae') THEN coalesce(metrics['best_mape'], 0.0) ELSE metrics['mape'] END AS mape
FROM dv
"""

VERSION_HISTORY = f"""
WITH {_DV}
SELECT model_name, version,
  CAST(row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS INTEGER) AS rank,
  lead(version) OVER (PARTITION BY model_name ORDER BY version DESC) AS previous_version,
  count(*) OVER (PARTITION BY model_name) AS n_versions,
  timezone('UTC', created_at_utc) AS created_at_utc
FROM dv
"""

CURRENT_MODEL_VERSIONS = f"""
WITH {_DV},
cur AS (SELECT DISTINCT ON (model_name) model_name, version AS current_version, action, promoted_at
        FROM model_promotions ORDER BY model_name, promoted_at DESC, promotion_id DESC)
SELECT cur.model_name, cur.current_version, cur.action, timezone('UTC', cur.promoted_at) AS promoted_at,
  EXISTS (SELECT 1 FROM dv WHERE dv.model_name = cur.model_name AND dv.version = cur.current_version) AS version_known
FROM cur
"""

MODEL_REGISTRY_SNAPSHOT = f"""
WITH {_DV},
cur AS ({CURRENT_MODEL_VERSIONS}),
st AS (SELECT model_name, count(*) AS n_versions, max(version) AS newest_version FROM dv GROUP BY model_name),
names AS (SELECT model_name FROM st UNION SELECT model_name FROM cur)
SELECT names.model_name, coalesce(st.n_versions, 0) AS n_versions, st.newest_version, cur.current_version,
  coalesce(cur.version_known AND cur.current_version <> st.newest_version, false) AS rolled_back
FROM names LEFT JOIN st USING (model_name) LEFT JOIN cur USING (model_name)
"""

_PAIRS = f"""
n AS ({NORMALIZE_VERSION_METRICS}),
h AS ({VERSION_HISTORY}),
pairs AS (
  SELECT h.model_name, h.version, h.previous_version,
         a.mae AS mae_a, a.rmse AS rmse_a, a.mape AS mape_a, b.mae AS mae_b, b.rmse AS rmse_b, b.mape AS mape_b
  FROM h JOIN n b ON b.model_name = h.model_name AND b.version = h.version
         JOIN n a ON a.model_name = h.model_name AND a.version = h.previous_version
)"""

COMPARE_CONSECUTIVE_VERSIONS = f"""
WITH {_PAIRS}
SELECT model_name, model_name || '@' || previous_version AS label_a, model_name || '@' || version AS label_b,
  mae_a, mae_b, mae_b - mae_a AS delta,
  CASE WHEN mae_b = 0 THEN mae_b - mae_a ELSE (mae_b - mae_a) / mae_b END AS relative_delta,
  CASE WHEN mae_a < mae_b THEN model_name || '@' || previous_version
       WHEN mae_a > mae_b THEN model_name || '@' || version ELSE 'tie' END AS winner,
  'registry_metadata_ab' AS source
FROM pairs WHERE mae_a IS NOT NULL AND mae_b IS NOT NULL
"""

METRIC_DEGRADATION_ALERTS = f"""
WITH {_PAIRS},
long AS (
  SELECT model_name, version, previous_version, 'mae' AS metric, mae_a AS previous, mae_b AS current FROM pairs
  UNION ALL SELECT model_name, version, previous_version, 'rmse', rmse_a, rmse_b FROM pairs
  UNION ALL SELECT model_name, version, previous_version, 'mape', mape_a, mape_b FROM pairs
),
r AS (SELECT *, CASE WHEN previous = 0 THEN current ELSE (current - previous) / abs(previous) END AS relative_change
      FROM long WHERE previous IS NOT NULL AND current IS NOT NULL)
SELECT model_name, version, previous_version, metric, previous, current, relative_change, 0.15 AS threshold,
  upper(metric) || ' degraded: ' || printf('%.4f', previous) || ' -> ' || printf('%.4f', current)
    || ' (+' || printf('%.1f', relative_change * 100) || '%)' AS message
FROM r WHERE relative_change > 0.15
"""

MONITORING_HISTORY = f"""
WITH {_DV},
h AS ({VERSION_HISTORY}),
n AS ({NORMALIZE_VERSION_METRICS}),
al AS ({METRIC_DEGRADATION_ALERTS}),
m AS (SELECT model_name, version,
             list(message ORDER BY CASE metric WHEN 'mae' THEN 0 WHEN 'rmse' THEN 1 ELSE 2 END) AS alerts
      FROM al GROUP BY model_name, version)
SELECT h.model_name, h.version, h.previous_version,
  {{'mae': n.mae, 'rmse': n.rmse, 'mape': n.mape}} AS metrics,
  coalesce(m.alerts, []) AS alerts
FROM h JOIN n USING (model_name, version) LEFT JOIN m USING (model_name, version)
"""
