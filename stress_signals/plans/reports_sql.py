"""Reference SQL (DuckDB dialect) for report tables at default settings.

Complete queries over the tables registered as views under their names.
"""

from stress_signals.plans.monitor_sql import monitor_query

SUBSCRIBER_RECIPIENTS = """WITH parts AS (
  SELECT entity_id, subscription_id, send_when_quiet,
    lower(regexp_replace(unnest(string_split(recipients, ',')), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS recipient
  FROM subscriptions WHERE recipients IS NOT NULL
)
SELECT entity_id, recipient, count(DISTINCT subscription_id) AS n_subscriptions,
  coalesce(bool_or(coalesce(send_when_quiet, false)), false) AS quiet
FROM parts WHERE recipient <> '' GROUP BY 1, 2"""

THRESHOLD_LEVELS = """WITH s AS (
  SELECT e.entity_id,
    coalesce(m.hy_level, 6.0::DOUBLE) AS hy, coalesce(m.bbb_level, 2.5::DOUBLE) AS bbb,
    coalesce(m.z_level, 1.75::DOUBLE) AS z, coalesce(m.spread_bps_level, 10.0::DOUBLE) AS sp,
    coalesce(m.rrp_z_level, 2.25::DOUBLE) AS rrp, coalesce(m.repo_z_level, 2.25::DOUBLE) AS repo
  FROM entities e LEFT JOIN monitor_settings m USING (entity_id)
)
SELECT entity_id, 'hy_oas' AS signal, hy AS stress_level, hy + 1.5::DOUBLE AS crisis_level FROM s
UNION ALL SELECT entity_id, 'bbb_oas', bbb, bbb + 0.75::DOUBLE FROM s
UNION ALL SELECT entity_id, 'hy_oas_z', z, z + 1.0::DOUBLE FROM s
UNION ALL SELECT entity_id, 'bbb_oas_z', z, z + 1.0::DOUBLE FROM s
UNION ALL SELECT entity_id, 'sofr_effr_spread_bps', sp, greatest(sp + 10.0::DOUBLE, 20.0::DOUBLE) FROM s
UNION ALL SELECT entity_id, 'rrp_total_z', rrp, rrp + 0.5::DOUBLE FROM s
UNION ALL SELECT entity_id, 'repo_total_z', repo, repo + 0.5::DOUBLE FROM s
UNION ALL SELECT entity_id, 'stress_score', 1.10::DOUBLE, 1.73::DOUBLE FROM s"""

FORMAT_THRESHOLDS = f"""WITH t AS ({THRESHOLD_LEVELS})
SELECT entity_id, signal,
  CASE signal
    WHEN 'hy_oas' THEN printf('STRESS at %.2f %% and CRISIS at %.2f %%', stress_level, crisis_level)
    WHEN 'bbb_oas' THEN printf('STRESS at %.2f %% and CRISIS at %.2f %%', stress_level, crisis_level)
    WHEN 'sofr_effr_spread_bps' THEN printf('STRESS at %.1f bps and CRISIS at %.1f bps', stress_level, crisis_level)
    ELSE printf('STRESS at %.2f and CRISIS at %.2f', stress_level, crisis_level) END AS phrase
FROM t WHERE signal IN ('hy_oas', 'bbb_oas', 'sofr_effr_spread_bps', 'rrp_total_z', 'stress_score')"""

SNAPSHOT = monitor_query(
    """, latest_vals AS (
  SELECT entity_id, signal, max(obs_date) AS obs_date, arg_max(value, obs_date) AS value FROM (
    SELECT entity_id, signal, obs_date, value FROM zs
      WHERE value IS NOT NULL AND signal IN ('hy_oas', 'bbb_oas', 'hy_minus_bbb', 'sofr_effr_spread_bps')
    UNION ALL SELECT entity_id, 'rrp_total_z', obs_date, z FROM zs WHERE signal = 'rrp_total' AND z IS NOT NULL
    UNION ALL SELECT entity_id, 'stress_score', obs_date, stress_score FROM stress
    UNION ALL SELECT entity_id, 'stress_prob', obs_date, stress_prob FROM stress
  ) GROUP BY 1, 2
),
lines AS (
  SELECT * FROM (VALUES (1, 'HY OAS', 'hy_oas'), (2, 'BBB OAS', 'bbb_oas'), (3, 'HY - BBB', 'hy_minus_bbb'),
    (4, 'SOFR-EFFR spread', 'sofr_effr_spread_bps'), (5, 'RRP total', 'rrp_total_z'),
    (7, 'Stress score', 'stress_score'), (8, 'Stress probability', 'stress_prob')) t(row_order, label, signal)
)
SELECT e.entity_id, l.row_order, l.label, l.signal, v.obs_date, v.value,
  coalesce(CASE
    WHEN l.signal IN ('hy_oas', 'bbb_oas', 'hy_minus_bbb') THEN printf('%.2f%%', v.value)
    WHEN l.signal = 'sofr_effr_spread_bps' THEN printf('%.1f bps', v.value)
    WHEN l.signal = 'stress_prob' THEN printf('%.1f%%', v.value * 100.0::DOUBLE)
    ELSE printf('%.2f', v.value) END || ' on ' || strftime(v.obs_date, '%Y-%m-%d'), 'n/a') AS text
FROM entities e CROSS JOIN lines l
LEFT JOIN latest_vals v ON v.entity_id = e.entity_id AND v.signal = l.signal""",
    alerts=False,
)

FORMAT_LATEST = f"SELECT entity_id, signal, text FROM ({SNAPSHOT})"

ALERT_OUTBOX = monitor_query(
    f""", gate AS (
  SELECT e.entity_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n_alerts,
    CASE WHEN coalesce(a.n, 0) > 0 THEN 'ALERT' ELSE 'STATUS' END AS tag
  FROM entities e LEFT JOIN (SELECT entity_id, count(*) AS n FROM alerts GROUP BY 1) a USING (entity_id)
),
rec AS ({SUBSCRIBER_RECIPIENTS})
SELECT g.entity_id, r.recipient, g.tag, '[' || g.tag || '] Stress Monitor' AS subject, g.n_alerts
FROM gate g JOIN rec r USING (entity_id)
WHERE g.n_alerts > 0 OR r.quiet"""
)

_CHART_POINTS = """, pts AS (
  SELECT entity_id, 1 AS chart, signal, obs_date, value, 6.0::DOUBLE AS stress_level, 7.5::DOUBLE AS crisis_level
    FROM zs WHERE signal = 'hy_oas' AND value IS NOT NULL
  UNION ALL SELECT entity_id, 2, signal, obs_date, value, 2.5::DOUBLE, 3.25::DOUBLE
    FROM zs WHERE signal = 'bbb_oas' AND value IS NOT NULL
  UNION ALL SELECT entity_id, 3, signal, obs_date, value, 10.0::DOUBLE, 20.0::DOUBLE
    FROM zs WHERE signal = 'sofr_effr_spread_bps' AND value IS NOT NULL
  UNION ALL SELECT entity_id, 4, 'rrp_total_z', obs_date, z, 2.25::DOUBLE, 2.75::DOUBLE
    FROM zs WHERE signal = 'rrp_total' AND z IS NOT NULL
  UNION ALL SELECT entity_id, 5, signal, obs_date, value, mean + 1.75::DOUBLE * sd, mean + 2.75::DOUBLE * sd
    FROM zs WHERE signal = 'hy_minus_bbb' AND value IS NOT NULL
  UNION ALL SELECT entity_id, 7, 'stress_score', obs_date, stress_score, 1.10::DOUBLE, 1.73::DOUBLE FROM stress
  UNION ALL SELECT entity_id, 8, 'stress_prob', obs_date, stress_prob * 100.0::DOUBLE, 75.0::DOUBLE, 85.0::DOUBLE FROM stress
),
shown AS (
  SELECT * FROM (SELECT *, max(obs_date) OVER (PARTITION BY entity_id, chart) AS last FROM pts)
  WHERE obs_date >= last - INTERVAL 90 DAY
)
"""

CHART_SERIES = monitor_query(
    _CHART_POINTS + "SELECT entity_id, chart, signal, obs_date, value, stress_level, crisis_level FROM shown",
    alerts=False,
)

OVERLAY_BANDS = monitor_query(
    _CHART_POINTS
    + """SELECT entity_id, signal, k, obs_date, level FROM (
  SELECT entity_id, signal, 1.75::DOUBLE AS k, obs_date, stress_level AS level FROM shown WHERE chart = 5
  UNION ALL SELECT entity_id, signal, 2.75::DOUBLE, obs_date, crisis_level FROM shown WHERE chart = 5
) WHERE level IS NOT NULL""",
    alerts=False,
)
