"""Report and response-log queries against their DuckDB restatement."""

import os

import pytest

from stress_signals import jobs
from stress_signals.plans import reports_sql
from stress_signals.sources import decoders_sql, responses_sql
from tests.compare import assert_same, duck

CASES = [
    ("snapshot", jobs.snapshot, reports_sql.SNAPSHOT),
    ("format_latest", jobs.format_latest, reports_sql.FORMAT_LATEST),
    ("chart_series", jobs.chart_series, reports_sql.CHART_SERIES),
    ("overlay_bands", jobs.overlay_bands, reports_sql.OVERLAY_BANDS),
    ("alert_outbox", jobs.alert_outbox, reports_sql.ALERT_OUTBOX),
    ("threshold_levels", jobs.threshold_levels, reports_sql.THRESHOLD_LEVELS),
    ("format_thresholds", jobs.format_thresholds, reports_sql.FORMAT_THRESHOLDS),
    ("subscriber_recipients", jobs.subscriber_recipients, reports_sql.SUBSCRIBER_RECIPIENTS),
    ("classify_fetch_errors", jobs.classify_fetch_errors, responses_sql.CLASSIFY_FETCH_ERRORS),
    ("select_response", jobs.select_response, responses_sql.SELECT_RESPONSE),
    ("fetch_health", jobs.fetch_health, responses_sql.FETCH_HEALTH),
    ("fred_observations", jobs.fred_observations, decoders_sql.FRED_OBSERVATIONS),
    ("reference_rates", jobs.reference_rates, decoders_sql.REFERENCE_RATES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,expected_sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, expected_sql):
    root = os.path.join(data_root, folder)
    assert_same(query(spark, root), duck(root, expected_sql))
