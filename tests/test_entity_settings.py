"""Per-entity settings give the same alerts as a run with those settings."""

from pyspark.sql import functions as F

from stress_signals.config import MonitorSettings
from stress_signals.plans import monitor
from stress_signals.sources import tables
from stress_signals.sources.tables import SETTINGS_SCHEMA
from tests.compare import assert_same


def settings_rows(spark, rows):
    return spark.createDataFrame(rows, SETTINGS_SCHEMA)


def test_without_settings_rows_equals_default_run(spark, sf0001):
    obs = tables.observations(spark, sf0001)
    empty = settings_rows(spark, [])
    assert_same(monitor.entity_settings_monitor(obs, empty), monitor.stress_alerts(obs).toPandas())


def test_settings_row_equals_run_with_those_settings(spark, sf0001):
    obs = tables.observations(spark, sf0001)
    ids = [r.entity_id for r in obs.select("entity_id").distinct().orderBy("entity_id").limit(3).collect()]
    a, b = ids[0], ids[1]
    import datetime as dt

    upd = dt.datetime(2026, 1, 1)
    rows = [
        (a, 20, 200, True, 5.0, 1.0, 1.0, 5.0, 1.5, 1.5, None, upd),
        (b, None, None, None, None, None, None, None, None, None, None, upd),
    ]
    got = monitor.entity_settings_monitor(obs, settings_rows(spark, rows))
    s_a = MonitorSettings(window=20, lookback_days=200, include_repo=True, hy_level=5.0, bbb_level=1.0,
                          z_level=1.0, spread_bps_level=5.0, rrp_z_level=1.5, repo_z_level=1.5)
    exp_a = monitor.stress_alerts(obs.where(F.col("entity_id") == a), s_a).toPandas()
    exp_rest = monitor.stress_alerts(obs.where(F.col("entity_id") != a)).toPandas()
    assert_same(got.where(F.col("entity_id") == a), exp_a)
    assert_same(got.where(F.col("entity_id") != a), exp_rest)
    assert len(exp_a) > 0
