"""The monitor queries against their DuckDB restatement on the sf0.01 tables."""

import os

import pytest

from stress_signals import jobs
from stress_signals.plans import monitor_sql as sql
from tests.compare import assert_same, duck

CASES = [
    ("current_observations", jobs.current_observations, sql.CURRENT_OBSERVATIONS),
    ("normalize_series", jobs.normalize_series, sql.NORMALIZE_SERIES),
    ("lookback_filter", jobs.lookback_filter, sql.LOOKBACK_FILTER),
    ("latest_valid", jobs.latest_valid, sql.LATEST_VALID),
    ("latest_date", jobs.latest_date, sql.LATEST_DATE),
    ("trailing_days", jobs.trailing_days, sql.TRAILING_DAYS),
    ("last_n_rows", jobs.last_n_rows, sql.LAST_N_ROWS),
    ("last_n_above", jobs.last_n_above, sql.LAST_N_ABOVE),
    ("chronological_order", jobs.chronological_order, sql.CHRONOLOGICAL_ORDER),
    ("series_coverage", jobs.series_coverage, sql.SERIES_COVERAGE),
    ("align_series", jobs.align_series, sql.ALIGN_SERIES),
    ("series_difference", jobs.series_difference, sql.SERIES_DIFFERENCE),
    ("asof_spread", jobs.asof_spread, sql.ASOF_SPREAD),
    ("forward_fill", jobs.forward_fill, sql.FORWARD_FILL),
    ("signal_panel", jobs.signal_panel, sql.SIGNAL_PANEL),
    ("rolling_zscore", jobs.rolling_zscore, sql.ROLLING_ZSCORE),
    ("rolling_stats", jobs.rolling_stats, sql.ROLLING_STATS),
    ("dynamic_threshold", jobs.dynamic_threshold, sql.DYNAMIC_THRESHOLD),
    ("reindex_to_base", jobs.reindex_to_base, sql.REINDEX_TO_BASE),
    ("stress_score", jobs.stress_score, sql.STRESS_SCORE),
    ("stress_panel", jobs.stress_panel, sql.STRESS_PANEL),
    ("logistic", jobs.logistic_probability, sql.LOGISTIC),
    ("classify_regime", jobs.regime_labels, sql.CLASSIFY_REGIME),
    ("current_regime", jobs.current_regime, sql.CURRENT_REGIME),
    ("regime_transitions", jobs.regime_transitions, sql.REGIME_TRANSITIONS),
    ("regime_counts_by_date", jobs.regime_counts_by_date, sql.REGIME_COUNTS_BY_DATE),
    ("top_stressed_entities", jobs.top_stressed_entities, sql.TOP_STRESSED_ENTITIES),
    ("regime_summary", jobs.regime_summary, sql.REGIME_SUMMARY),
    ("stress_alerts", jobs.stress_alerts, sql.STRESS_ALERTS),
    ("stress_contributions", jobs.stress_contributions, sql.STRESS_CONTRIBUTIONS),
    ("alert_staleness", jobs.alert_staleness, sql.ALERT_STALENESS),
    ("alert_repo_z", jobs.alert_repo_z, sql.one_rule(9, include_repo=True)),
    ("alert_gate", jobs.alert_gate, sql.ALERT_GATE),
    ("alert_changes", jobs.alert_changes, sql.ALERT_CHANGES),
    ("revision_impact", jobs.revision_impact, sql.REVISION_IMPACT),
    ("monitor_backfill", jobs.monitor_backfill, sql.MONITOR_BACKFILL),
    ("point_in_time_alerts", jobs.point_in_time_alerts, sql.POINT_IN_TIME_ALERTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,expected_sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, expected_sql):
    root = os.path.join(data_root, folder)
    assert_same(query(spark, root), duck(root, expected_sql))
