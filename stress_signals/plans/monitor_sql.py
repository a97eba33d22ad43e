"""Reference SQL (DuckDB dialect) for the monitor queries.

The constants at the bottom are complete queries over the tables registered
as views under their own names. They restate the monitor's rules in plain
SQL so tests can check the Spark plans against an independent engine. The
chain is keyed by a run column ``run`` (a run date, or a view label) and the
entity, so single runs, backfills, point-in-time replays and revision views
share one statement of the rules. Defaults: run date 2026-12-31, lookback 365
days, window 60, no repo input.
"""

from __future__ import annotations

import datetime as dt

from stress_signals.config import default_backfill_dates

SERIES = "('hy_oas', 'bbb_oas', 'sofr', 'effr', 'rrp_total', 'repo_total')"
AS_OF = dt.date(2026, 12, 31)


def _date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def _runs(dates) -> str:
    return "runs AS (SELECT unnest([" + ", ".join(_date(d) for d in dates) + "]) AS run)"


def _winner(source: str, order: str) -> str:
    """Rows of ``source`` ranked per (run, entity, series, date); rank 1 wins."""
    return f"""(
    SELECT *, row_number() OVER (
      PARTITION BY run, entity_id, series_id, obs_date
      ORDER BY {order}) AS rn
    FROM {source})"""


_LATEST_FIRST = "ingested_at DESC, ok DESC, CASE WHEN ok THEN value END DESC NULLS LAST"
_EARLIEST_FIRST = "ingested_at ASC, ok ASC, CASE WHEN ok THEN value END ASC NULLS FIRST"

_OBS = f"""obs AS (
  SELECT entity_id, series_id, obs_date, value, ingested_at,
         (value IS NOT NULL AND NOT isnan(value)) AS ok
  FROM series_observations WHERE series_id IN {SERIES}
)"""


def clean_ctes(mode: str = "current", dates=(AS_OF,), lookback: int = 365) -> str:
    """CTEs ending in ``clean(run, entity_id, series_id, obs_date, value)``.

    ``current``: newest delivery wins, one block per run date; ``pit``: only
    deliveries landed before the midnight after each run date; ``views``: run
    'first' (first delivery) and 'current' at the first run date.
    """
    window = "c.obs_date BETWEEN r.run - INTERVAL {lb} DAY AND r.run".format(lb=lookback)
    if mode == "current":
        return f"""{_OBS},
{_runs(dates)},
latest AS (SELECT * FROM {_winner("(SELECT NULL AS run, * FROM obs)", _LATEST_FIRST)} WHERE rn = 1 AND ok),
clean AS (
  SELECT r.run, c.entity_id, c.series_id, c.obs_date, c.value
  FROM latest c JOIN runs r ON {window}
)"""
    if mode == "pit":
        return f"""{_OBS},
{_runs(dates)},
seen AS (
  SELECT r.run, c.* FROM obs c JOIN runs r
    ON c.ingested_at < CAST(r.run + INTERVAL 1 DAY AS TIMESTAMP) AND {window}
),
clean AS (
  SELECT run, entity_id, series_id, obs_date, value
  FROM {_winner("seen", _LATEST_FIRST)} WHERE rn = 1 AND ok
)"""
    if mode == "views":
        d = dates[0]
        inside = f"obs_date BETWEEN {_date(d)} - INTERVAL {lookback} DAY AND {_date(d)}"
        return f"""{_OBS},
firsts AS (SELECT * FROM {_winner(f"(SELECT 'first' AS run, * FROM obs WHERE {inside})", _EARLIEST_FIRST)}),
currents AS (SELECT * FROM {_winner(f"(SELECT 'current' AS run, * FROM obs WHERE {inside})", _LATEST_FIRST)}),
clean AS (
  SELECT run, entity_id, series_id, obs_date, value FROM firsts WHERE rn = 1 AND ok
  UNION ALL
  SELECT run, entity_id, series_id, obs_date, value FROM currents WHERE rn = 1 AND ok
)"""
    raise ValueError(mode)


def signal_ctes(window: int = 60, include_repo: bool = False) -> str:
    """CTEs from ``clean`` to ``wide``, ``filled``, ``sig`` and ``zs`` (signals with z)."""
    repo_sig = (
        "\n  UNION ALL SELECT run, entity_id, 'repo_total', obs_date, repo_total FROM filled WHERE repo_total IS NOT NULL"
        if include_repo
        else ""
    )
    return f""",
wide AS (
  SELECT run, entity_id, obs_date,
    max(value) FILTER (WHERE series_id = 'hy_oas') AS hy_oas,
    max(value) FILTER (WHERE series_id = 'bbb_oas') AS bbb_oas,
    max(value) FILTER (WHERE series_id = 'sofr') AS sofr,
    max(value) FILTER (WHERE series_id = 'effr') AS effr,
    max(value) FILTER (WHERE series_id = 'rrp_total') AS rrp_total,
    max(value) FILTER (WHERE series_id = 'repo_total') AS repo_total
  FROM clean GROUP BY run, entity_id, obs_date
),
rated AS (SELECT *, (sofr IS NOT NULL OR effr IS NOT NULL) AS rate_day FROM wide),
filled AS (
  SELECT *,
    CASE WHEN rate_day THEN last_value(sofr IGNORE NULLS) OVER w END AS sofr_ff,
    CASE WHEN rate_day THEN last_value(effr IGNORE NULLS) OVER w END AS effr_ff
  FROM rated
  WINDOW w AS (PARTITION BY run, entity_id, rate_day ORDER BY obs_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sig AS (
  SELECT run, entity_id, 'hy_oas' AS signal, obs_date, hy_oas AS value FROM filled WHERE hy_oas IS NOT NULL
  UNION ALL SELECT run, entity_id, 'bbb_oas', obs_date, bbb_oas FROM filled WHERE bbb_oas IS NOT NULL
  UNION ALL SELECT run, entity_id, 'hy_minus_bbb', obs_date, hy_oas - bbb_oas FROM filled
    WHERE hy_oas IS NOT NULL OR bbb_oas IS NOT NULL
  UNION ALL SELECT run, entity_id, 'sofr', obs_date, sofr_ff FROM filled WHERE rate_day
  UNION ALL SELECT run, entity_id, 'effr', obs_date, effr_ff FROM filled WHERE rate_day
  UNION ALL SELECT run, entity_id, 'sofr_effr_spread_bps', obs_date, (sofr_ff - effr_ff) * 100.0::DOUBLE
    FROM filled WHERE rate_day
  UNION ALL SELECT run, entity_id, 'rrp_total', obs_date, rrp_total FROM filled WHERE rrp_total IS NOT NULL{repo_sig}
),
stats AS (
  SELECT *,
    count(value) OVER fw AS n,
    avg(value) OVER fw AS mean_raw,
    stddev_pop(value) OVER fw AS sd_raw,
    count(value) OVER (PARTITION BY run, entity_id, signal, value IS NULL) AS total
  FROM sig
  WINDOW fw AS (PARTITION BY run, entity_id, signal, value IS NULL ORDER BY obs_date
                ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
),
zs AS (
  SELECT run, entity_id, signal, obs_date, value, n,
    CASE WHEN ok THEN mean_raw END AS mean,
    CASE WHEN ok THEN sd_raw END AS sd,
    CASE WHEN ok AND sd_raw <> 0 AND signal NOT IN ('sofr', 'effr')
         THEN (value - mean_raw) / sd_raw END AS z
  FROM (SELECT *, value IS NOT NULL AND n >= least({window}, total, 5) AS ok FROM stats)
)"""


def _regime(x: str) -> str:
    return (
        f"CASE WHEN {x} >= 0.85::DOUBLE THEN 'CRISIS' WHEN {x} >= 0.75::DOUBLE THEN 'STRESS' "
        f"WHEN {x} >= 0.60::DOUBLE THEN 'WATCH' ELSE 'NORMAL' END"
    )


def _zf(signal: str) -> str:
    return f"max(z) FILTER (WHERE signal = '{signal}')"


STRESS_CTES = f""",
score AS (
  SELECT run, entity_id, obs_date,
    0.35::DOUBLE * coalesce({_zf('hy_oas')}, 0.0::DOUBLE)
    + 0.20::DOUBLE * coalesce({_zf('bbb_oas')}, 0.0::DOUBLE)
    + 0.20::DOUBLE * coalesce({_zf('hy_minus_bbb')}, 0.0::DOUBLE)
    + 0.15::DOUBLE * coalesce({_zf('sofr_effr_spread_bps')}, 0.0::DOUBLE)
    + 0.05::DOUBLE * CASE WHEN bool_or(signal = 'hy_oas') THEN coalesce({_zf('rrp_total')}, 0.0::DOUBLE)
                          ELSE 0.0::DOUBLE END
    + 0.05::DOUBLE * CASE WHEN bool_or(signal = 'hy_oas') THEN coalesce({_zf('repo_total')}, 0.0::DOUBLE)
                          ELSE 0.0::DOUBLE END AS stress_score,
    (CASE WHEN {_zf('hy_oas')} IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN {_zf('bbb_oas')} IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN {_zf('hy_minus_bbb')} IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN {_zf('sofr_effr_spread_bps')} IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN bool_or(signal = 'hy_oas') AND {_zf('rrp_total')} IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN bool_or(signal = 'hy_oas') AND {_zf('repo_total')} IS NOT NULL THEN 1 ELSE 0 END
    )::INTEGER AS n_present
  FROM zs
  GROUP BY run, entity_id, obs_date
  HAVING bool_or(signal IN ('hy_oas', 'bbb_oas', 'hy_minus_bbb', 'sofr_effr_spread_bps'))
),
prob AS (SELECT *, 1.0::DOUBLE / (1.0::DOUBLE + exp(-stress_score)) AS stress_prob FROM score),
stress AS (
  SELECT run, entity_id, obs_date, stress_score, stress_prob,
    {_regime('stress_prob')} AS regime, {_regime('latest')} AS current_regime, n_present
  FROM (SELECT *, arg_max(stress_prob, obs_date) OVER (PARTITION BY run, entity_id) AS latest FROM prob)
)"""


def _rule(order, category, name, metric, cond, severity, message, threshold, join_gap=False) -> str:
    src = "ms LEFT JOIN gap USING (run, entity_id)" if join_gap else "ms"
    return f"""  SELECT run, entity_id, {order} AS rule_order, '{category}' AS category, '{name}' AS name,
    {severity} AS severity, {message} AS message, d AS obs_date, x AS value, {threshold}::DOUBLE AS threshold
  FROM {src} WHERE metric = '{metric}' AND ({cond})"""


def alert_ctes(include_repo: bool = False) -> str:
    """CTEs from ``zs`` and ``stress`` to ``alerts`` (one row per fired rule)."""
    rules = [
        _rule(1, "credit", "High Yield OAS", "hy_oas", "x >= 6.0::DOUBLE",
              "CASE WHEN x >= 7.5::DOUBLE THEN 'high' ELSE 'medium' END",
              "printf('HY OAS at %.2f%%, base level %.2f%%', x, 6.0::DOUBLE)", 6.0),
        _rule(2, "credit", "High Yield OAS z-score", "hy_oas_z", "x >= 2.5::DOUBLE OR (c3 >= 3 AND m3 >= 1.75::DOUBLE)",
              "CASE WHEN x >= 2.5::DOUBLE THEN 'high' ELSE 'medium' END",
              "printf('HY OAS z-score at %.2f, base level %.2f', x, 1.75::DOUBLE)", 1.75),
        _rule(3, "credit", "BBB OAS", "bbb_oas", "x >= 2.5::DOUBLE", "'medium'",
              "printf('BBB OAS at %.2f%%, base level %.2f%%', x, 2.5::DOUBLE)", 2.5),
        _rule(4, "credit", "BBB OAS z-score", "bbb_oas_z", "x >= 2.5::DOUBLE OR (c3 >= 3 AND m3 >= 1.75::DOUBLE)",
              "'medium'", "printf('BBB OAS z-score at %.2f, base level %.2f', x, 1.75::DOUBLE)", 1.75),
        _rule(5, "credit", "HY vs BBB dispersion", "hy_minus_bbb_z",
              "x >= 2.25::DOUBLE OR (c3 >= 3 AND m3 >= 1.75::DOUBLE)",
              "CASE WHEN x >= 2.75::DOUBLE THEN 'high' ELSE 'medium' END",
              "printf('HY-BBB spread at %.2f%%, z-score %.2f, base level %.2f', gap, x, 1.75::DOUBLE)", 1.75,
              join_gap=True),
        _rule(6, "liquidity", "SOFR-EFFR spread", "sofr_effr_spread_bps", "x >= 10.0::DOUBLE",
              "CASE WHEN x >= 20.0::DOUBLE THEN 'high' ELSE 'medium' END",
              "printf('SOFR-EFFR spread at %.1f bps, base level %.1f bps', x, 10.0::DOUBLE)", 10.0),
        _rule(7, "liquidity", "SOFR-EFFR z-score", "sofr_effr_spread_bps_z",
              "x >= 2.5::DOUBLE OR (c2 >= 2 AND m2 >= 2.0::DOUBLE)",
              "CASE WHEN x >= 3.0::DOUBLE THEN 'high' ELSE 'medium' END",
              "printf('SOFR-EFFR z-score at %.2f, base level %.2f', x, 2.0::DOUBLE)", 2.0),
        _rule(8, "liquidity", "RRP total z-score", "rrp_total_z", "x >= 2.75::DOUBLE OR (c3 >= 3 AND m3 >= 2.25::DOUBLE)",
              "'medium'", "printf('RRP total z-score at %.2f, base level %.2f', x, 2.25::DOUBLE)", 2.25),
    ]
    if include_repo:
        rules.append(
            _rule(9, "liquidity", "Repo total z-score", "repo_total_z",
                  "x >= 2.75::DOUBLE OR (c3 >= 3 AND m3 >= 2.25::DOUBLE)",
                  "'medium'", "printf('Repo total z-score at %.2f, base level %.2f', x, 2.25::DOUBLE)", 2.25)
        )
    rules.append(
        _rule(10, "system", "Market Stress Regime", "stress_prob", "x >= 0.6::DOUBLE",
              "CASE WHEN x >= 0.85::DOUBLE THEN 'high' ELSE 'medium' END",
              f"printf('Regime %s at stress probability %.2f', {_regime('x')}, x)", 0.6)
    )
    union = "\n  UNION ALL\n".join(rules)
    return f""",
metric_rows AS (
  SELECT run, entity_id, signal AS metric, obs_date, value AS v FROM zs
    WHERE value IS NOT NULL AND signal IN ('hy_oas', 'bbb_oas', 'hy_minus_bbb', 'sofr_effr_spread_bps')
  UNION ALL SELECT run, entity_id, signal || '_z', obs_date, z FROM zs WHERE z IS NOT NULL
  UNION ALL SELECT run, entity_id, 'stress_prob', obs_date, stress_prob FROM stress
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run, entity_id, metric ORDER BY obs_date DESC) AS rn
  FROM metric_rows
),
ms AS (
  SELECT run, entity_id, metric,
    max(v) FILTER (WHERE rn = 1) AS x,
    max(obs_date) FILTER (WHERE rn = 1) AS d,
    count(*) FILTER (WHERE rn <= 3) AS c3, min(v) FILTER (WHERE rn <= 3) AS m3,
    count(*) FILTER (WHERE rn <= 2) AS c2, min(v) FILTER (WHERE rn <= 2) AS m2
  FROM ranked GROUP BY run, entity_id, metric
),
gap AS (SELECT run, entity_id, x AS gap FROM ms WHERE metric = 'hy_minus_bbb'),
alerts AS (
{union}
)"""


ALERT_COLS = "entity_id, rule_order, category, name, severity, message, obs_date, value, threshold"


def monitor_query(select: str, mode="current", dates=(AS_OF,), window=60, include_repo=False, alerts=True) -> str:
    """A complete query: the CTE chain for the given run shape, then ``select``."""
    body = clean_ctes(mode, dates) + signal_ctes(window, include_repo) + STRESS_CTES
    if alerts:
        body += alert_ctes(include_repo)
    return "WITH " + body + "\n" + select


def _clean_all_query(select: str) -> str:
    return f"""WITH {_OBS},
clean_all AS (
  SELECT entity_id, series_id, obs_date, value, ingested_at
  FROM {_winner("(SELECT NULL AS run, * FROM obs)", _LATEST_FIRST)} WHERE rn = 1 AND ok
)
{select}"""


CURRENT_OBSERVATIONS = _clean_all_query("SELECT entity_id, series_id, obs_date, value, ingested_at FROM clean_all")

LOOKBACK_FILTER = _clean_all_query(
    "SELECT entity_id, series_id, obs_date, value FROM clean_all "
    "WHERE obs_date BETWEEN DATE '2026-12-31' - INTERVAL 365 DAY AND DATE '2026-12-31'"
)

LATEST_VALID = _clean_all_query(
    "SELECT entity_id, series_id, arg_max(value, obs_date) AS value FROM clean_all GROUP BY 1, 2"
)

LATEST_DATE = _clean_all_query(
    "SELECT entity_id, series_id, max(obs_date) AS obs_date, "
    "CAST(DATE '2026-12-31' - max(obs_date) AS INTEGER) AS days_stale FROM clean_all GROUP BY 1, 2"
)

TRAILING_DAYS = _clean_all_query(
    "SELECT entity_id, series_id, obs_date, value FROM ("
    "SELECT *, max(obs_date) OVER (PARTITION BY entity_id, series_id) AS last FROM clean_all) "
    "WHERE obs_date >= last - INTERVAL 90 DAY"
)

LAST_N_ROWS = _clean_all_query(
    "SELECT entity_id, series_id, obs_date, value, rank FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY entity_id, series_id ORDER BY obs_date DESC) AS INTEGER) AS rank "
    "FROM clean_all) WHERE rank <= 3"
)

CHRONOLOGICAL_ORDER = _clean_all_query(
    "SELECT entity_id, series_id, obs_date, value, "
    "CAST(row_number() OVER (PARTITION BY entity_id, series_id ORDER BY obs_date) AS INTEGER) AS seq FROM clean_all"
)

LAST_N_ABOVE = _clean_all_query(
    "SELECT entity_id, series_id, count(*) AS n_values, "
    "(count(*) >= 3 AND min(value) FILTER (WHERE rn <= 3) >= 6.0::DOUBLE) AS result FROM ("
    "SELECT *, row_number() OVER (PARTITION BY entity_id, series_id ORDER BY obs_date DESC) AS rn FROM clean_all "
    "WHERE obs_date BETWEEN DATE '2026-12-31' - INTERVAL 365 DAY AND DATE '2026-12-31') GROUP BY 1, 2"
)

NORMALIZE_SERIES = (
    "SELECT entity_id, lower(trim(series_id)) AS series_id, obs_date, value, ingested_at "
    "FROM series_observations WHERE value IS NOT NULL AND NOT isnan(value)"
)

SERIES_COVERAGE = f"""WITH {_OBS.replace("WHERE series_id IN " + SERIES, "")},
won AS (
  SELECT entity_id, series_id, obs_date, ok FROM {_winner("(SELECT NULL AS run, * FROM obs)", _LATEST_FIRST)}
  WHERE rn = 1
),
keyed AS (
  SELECT entity_id, series_id, obs_date,
    count(*) AS n_rows,
    count(DISTINCT (value, ingested_at)) AS n_distinct,
    count(*) FILTER (WHERE NOT ok) AS n_bad,
    count(*) FILTER (WHERE ingested_at > CAST(obs_date AS TIMESTAMP) + INTERVAL 3 DAY) AS n_late,
    count(DISTINCT value) FILTER (WHERE ok) AS n_values
  FROM obs GROUP BY 1, 2, 3
)
SELECT k.entity_id, k.series_id,
  CAST(sum(n_rows) AS BIGINT) AS n_rows,
  CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_exact_repeats,
  CAST(count(*) FILTER (WHERE n_values > 1) AS BIGINT) AS n_revised_keys,
  CAST(sum(n_bad) AS BIGINT) AS n_bad,
  CAST(sum(n_late) AS BIGINT) AS n_late,
  min(k.obs_date) FILTER (WHERE w.ok AND k.series_id IN {SERIES}) AS first_date,
  max(k.obs_date) FILTER (WHERE w.ok AND k.series_id IN {SERIES}) AS last_date
FROM keyed k JOIN won w USING (entity_id, series_id, obs_date)
GROUP BY 1, 2"""

ALIGN_SERIES = monitor_query(
    "SELECT entity_id, obs_date, hy_oas, bbb_oas, sofr, effr, rrp_total, repo_total FROM wide", alerts=False
)

SERIES_DIFFERENCE = monitor_query(
    "SELECT entity_id, obs_date, hy_oas - bbb_oas AS value FROM wide WHERE hy_oas IS NOT NULL OR bbb_oas IS NOT NULL",
    alerts=False,
)

ASOF_SPREAD = monitor_query(
    "SELECT entity_id, obs_date, sofr_ff, effr_ff, (sofr_ff - effr_ff) * 100.0::DOUBLE AS spread_bps "
    "FROM filled WHERE rate_day",
    alerts=False,
)

FORWARD_FILL = monitor_query(
    "SELECT entity_id, obs_date, sofr_ff AS sofr, effr_ff AS effr FROM filled WHERE rate_day", alerts=False
)

SIGNAL_PANEL = monitor_query("SELECT entity_id, signal, obs_date, value, z FROM zs", alerts=False)

ROLLING_ZSCORE = monitor_query(
    "SELECT entity_id, signal, obs_date, value, z FROM zs WHERE signal NOT IN ('sofr', 'effr')", alerts=False
)

ROLLING_STATS = monitor_query(
    "SELECT entity_id, signal, obs_date, CAST(n AS INTEGER) AS n, mean, sd FROM zs "
    "WHERE signal NOT IN ('sofr', 'effr') AND value IS NOT NULL",
    alerts=False,
)

DYNAMIC_THRESHOLD = monitor_query(
    "SELECT entity_id, signal, obs_date, mean + 1.75::DOUBLE * sd AS level FROM zs "
    "WHERE signal NOT IN ('sofr', 'effr') AND mean IS NOT NULL",
    alerts=False,
)

REINDEX_TO_BASE = monitor_query(
    "SELECT entity_id, obs_date, coalesce(max(z) FILTER (WHERE signal = 'rrp_total'), 0.0::DOUBLE) AS rrp_z, "
    "0.0::DOUBLE AS repo_z FROM zs GROUP BY entity_id, obs_date HAVING bool_or(signal = 'hy_oas')",
    alerts=False,
)

STRESS_SCORE = monitor_query("SELECT entity_id, obs_date, stress_score, n_present FROM score", alerts=False)

STRESS_PANEL = monitor_query(
    "SELECT entity_id, obs_date, stress_score, stress_prob, regime, current_regime, n_present FROM stress",
    alerts=False,
)

LOGISTIC = monitor_query("SELECT entity_id, obs_date, stress_score, stress_prob FROM stress", alerts=False)

CLASSIFY_REGIME = monitor_query("SELECT entity_id, obs_date, regime FROM stress", alerts=False)

CURRENT_REGIME = monitor_query("SELECT entity_id, obs_date, regime, current_regime FROM stress", alerts=False)

REGIME_TRANSITIONS = monitor_query(
    "SELECT entity_id, obs_date, from_regime, regime AS to_regime, stress_prob FROM ("
    "SELECT *, lag(regime) OVER (PARTITION BY entity_id ORDER BY obs_date) AS from_regime FROM stress) "
    "WHERE from_regime IS NOT NULL AND from_regime <> regime",
    alerts=False,
)

REGIME_COUNTS_BY_DATE = monitor_query(
    "SELECT obs_date, regime, count(*) AS n_entities FROM stress GROUP BY 1, 2", alerts=False
)

TOP_STRESSED_ENTITIES = monitor_query(
    """SELECT CAST(row_number() OVER (ORDER BY p DESC, l.entity_id) AS INTEGER) AS rank, l.entity_id,
  trim(e.entity_name) AS entity_name, p AS stress_prob, d AS obs_date, cr AS current_regime
FROM (SELECT entity_id, arg_max(stress_prob, obs_date) AS p, max(obs_date) AS d,
             arg_max(current_regime, obs_date) AS cr FROM stress GROUP BY entity_id) l
LEFT JOIN entities e USING (entity_id)
ORDER BY p DESC, l.entity_id LIMIT 20""",
    alerts=False,
)

STRESS_ALERTS = monitor_query(f"SELECT {ALERT_COLS} FROM alerts")


def one_rule(order: int, include_repo: bool = False) -> str:
    return monitor_query(f"SELECT {ALERT_COLS} FROM alerts WHERE rule_order = {order}", include_repo=include_repo)


ALERT_HY_LEVEL = one_rule(1)
ALERT_HY_Z = one_rule(2)
ALERT_BBB_LEVEL = one_rule(3)
ALERT_BBB_Z = one_rule(4)
ALERT_DISPERSION = one_rule(5)
ALERT_FUNDING_LEVEL = one_rule(6)
ALERT_FUNDING_Z = one_rule(7)
ALERT_RRP_Z = one_rule(8)
ALERT_REPO_Z = one_rule(9, include_repo=True)
ALERT_REGIME = one_rule(10)

ALERT_GATE = monitor_query(
    """SELECT e.entity_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n_alerts,
  CASE WHEN coalesce(a.n, 0) > 0 THEN 'ALERT' ELSE 'STATUS' END AS tag, coalesce(a.n, 0) > 0 AS send
FROM entities e LEFT JOIN (SELECT entity_id, count(*) AS n FROM alerts GROUP BY 1) a USING (entity_id)"""
)

REGIME_SUMMARY = monitor_query(
    """SELECT e.entity_id, coalesce(l.cr, 'n/a') AS regime,
  coalesce(printf('%.1f%% on %s', l.p * 100.0::DOUBLE, strftime(l.d, '%Y-%m-%d')), 'n/a') AS prob_text,
  l.d AS obs_date
FROM entities e LEFT JOIN (
  SELECT entity_id, arg_max(stress_prob, obs_date) AS p, max(obs_date) AS d, arg_max(current_regime, obs_date) AS cr
  FROM stress GROUP BY entity_id) l USING (entity_id)""",
    alerts=False,
)

BACKFILL_DATES = default_backfill_dates()

MONITOR_BACKFILL = monitor_query(f"SELECT run AS as_of, {ALERT_COLS} FROM alerts", dates=BACKFILL_DATES)

POINT_IN_TIME_ALERTS = monitor_query(f"SELECT run AS as_of, {ALERT_COLS} FROM alerts", mode="pit", dates=BACKFILL_DATES)

ALERT_CHANGES = monitor_query(
    """SELECT entity_id, rule_order,
  CASE WHEN prev IS NULL THEN 'new' WHEN now IS NULL THEN 'cleared' ELSE 'persisting' END AS change,
  prev AS severity_prev, now AS severity_now
FROM (SELECT entity_id, rule_order,
        max(severity) FILTER (WHERE run = DATE '2026-12-30') AS prev,
        max(severity) FILTER (WHERE run = DATE '2026-12-31') AS now
      FROM alerts GROUP BY 1, 2)""",
    dates=(dt.date(2026, 12, 30), AS_OF),
)

REVISION_IMPACT = monitor_query(
    """SELECT entity_id, rule_order, f AS severity_first, c AS severity_current
FROM (SELECT entity_id, rule_order,
        max(severity) FILTER (WHERE run = 'first') AS f,
        max(severity) FILTER (WHERE run = 'current') AS c
      FROM alerts GROUP BY 1, 2)
WHERE f IS DISTINCT FROM c""",
    mode="views",
)

STRESS_CONTRIBUTIONS = monitor_query(
    """, terms AS (
  SELECT s.entity_id, s.obs_date, w.signal, w.weight,
    CASE WHEN w.signal IN ('rrp_total', 'repo_total') AND NOT s.has_hy THEN NULL ELSE z.z END AS z
  FROM (SELECT run, entity_id, obs_date, bool_or(signal = 'hy_oas') AS has_hy FROM zs GROUP BY 1, 2, 3
        HAVING bool_or(signal IN ('hy_oas', 'bbb_oas', 'hy_minus_bbb', 'sofr_effr_spread_bps'))) s
  CROSS JOIN (VALUES ('hy_oas', 0.35::DOUBLE), ('bbb_oas', 0.20::DOUBLE), ('hy_minus_bbb', 0.20::DOUBLE),
                     ('sofr_effr_spread_bps', 0.15::DOUBLE), ('rrp_total', 0.05::DOUBLE), ('repo_total', 0.05::DOUBLE)) w(signal, weight)
  LEFT JOIN zs z ON z.run = s.run AND z.entity_id = s.entity_id AND z.obs_date = s.obs_date AND z.signal = w.signal
),
contrib AS (SELECT *, weight * coalesce(z, 0.0::DOUBLE) AS contribution FROM terms)
SELECT entity_id, obs_date, signal, weight, z, contribution,
  CASE WHEN sum(abs(contribution)) OVER (PARTITION BY entity_id, obs_date) > 0
       THEN contribution / sum(abs(contribution)) OVER (PARTITION BY entity_id, obs_date) END AS share
FROM contrib""",
    alerts=False,
)

ALERT_STALENESS = monitor_query(
    "SELECT entity_id, rule_order, name, severity, obs_date, "
    "CAST(DATE '2026-12-31' - obs_date AS INTEGER) AS days_old, (DATE '2026-12-31' - obs_date) > 5 AS stale FROM alerts"
)
