"""Ready-to-run queries over a folder of monitor tables.

Each function takes a SparkSession and the folder that holds the tables
(``<folder>/<table>.parquet``) plus optional run parameters, and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, MonitorSettings, default_backfill_dates
from stress_signals.functions.scalar import classify_regime, logistic
from stress_signals.operators import align, observations as ops
from stress_signals.operators.versions import observation_versions as value_versions
from stress_signals.plans import analytics, calibration, configured, daily, evaluation, fetch_checks, history, lineage, monitor, render, reports, what_if
from stress_signals.plans.monitor import MonitorRun, clean_in_lookback
from stress_signals.session import materialize
from stress_signals.sources import decoders, responses as resp, tables

S = DEFAULT_SETTINGS


def _obs(spark, root):
    return tables.observations(spark, root)


def _run(spark, root, settings: MonitorSettings = S) -> MonitorRun:
    return MonitorRun.from_settings(clean_in_lookback(_obs(spark, root), settings), settings)


# ------------------------------------------------------------ clean series


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """One current value per entity, series and date; newest revision wins."""
    return ops.current_observations(_obs(spark, root))


def normalize_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_series(_obs(spark, root))


def lookback_filter(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    clean = ops.current_observations(_obs(spark, root))
    return ops.lookback_filter(clean, settings.as_of, settings.lookback_days).select(
        "entity_id", "series_id", "obs_date", "value"
    )


def trailing_days(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    clean = ops.current_observations(_obs(spark, root)).select("entity_id", "series_id", "obs_date", "value")
    return ops.trailing_days(clean, days)


def latest_valid(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_valid(ops.current_observations(_obs(spark, root)))


def latest_date(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return ops.latest_date(ops.current_observations(_obs(spark, root)), settings.as_of)


def last_n_rows(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    clean = ops.current_observations(_obs(spark, root))
    return ops.last_n_rows(clean, n).select("entity_id", "series_id", "obs_date", "value", F.col("rank").cast("int"))


def last_n_above(spark: SparkSession, root: str, n: int = 3, threshold: float = 6.0, settings: MonitorSettings = S) -> DataFrame:
    return ops.last_n_above(clean_in_lookback(_obs(spark, root), settings), n, threshold)


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    clean = ops.current_observations(_obs(spark, root)).select("entity_id", "series_id", "obs_date", "value")
    return ops.chronological_order(clean).withColumn("seq", F.col("seq").cast("int"))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ops.series_coverage(_obs(spark, root))


# ------------------------------------------------------------ alignment and signals


def align_series(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return _run(spark, root, settings).wide


def series_difference(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return align.series_difference(_run(spark, root, settings).wide)


def asof_spread(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return align.asof_spread(_run(spark, root, settings).filled)


def forward_fill(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return asof_spread(spark, root, settings).select(
        "entity_id", "obs_date", F.col("sofr_ff").alias("sofr"), F.col("effr_ff").alias("effr")
    )


def rolling_stats(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    st = _run(spark, root, settings).stats
    return st.where(F.col("value").isNotNull()).select("entity_id", "signal", "obs_date", "n", "mean", "sd")


def rolling_zscore(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return _run(spark, root, settings).stats.select("entity_id", "signal", "obs_date", "value", "z")


def dynamic_threshold(spark: SparkSession, root: str, k: float = 1.75, settings: MonitorSettings = S) -> DataFrame:
    st = _run(spark, root, settings).stats
    return st.where(F.col("mean").isNotNull()).select(
        "entity_id", "signal", "obs_date", (F.col("mean") + F.lit(float(k)) * F.col("sd")).alias("level")
    )


def reindex_to_base(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return align.reindex_to_base(_run(spark, root, settings).signals)


def signal_panel(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return _run(spark, root, settings).signals.select("entity_id", "signal", "obs_date", "value", "z")


def stress_score(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return _run(spark, root, settings).scores


def stress_panel(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return _run(spark, root, settings).stress


def logistic_probability(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    sc = _run(spark, root, settings).scores
    return sc.select("entity_id", "obs_date", "stress_score", logistic(F.col("stress_score")).alias("stress_prob"))


def regime_labels(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    st = _run(spark, root, settings).stress
    return st.select("entity_id", "obs_date", classify_regime(F.col("stress_prob")).alias("regime"))


def current_regime(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return _run(spark, root, settings).stress.select("entity_id", "obs_date", "regime", "current_regime")


# ------------------------------------------------------------ alerts


def stress_alerts(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """The flagship: every fired rule per entity as of the run date."""
    return monitor.stress_alerts(_obs(spark, root), settings)


def _one_rule(spark, root, order: int, settings: MonitorSettings = S) -> DataFrame:
    return stress_alerts(spark, root, settings).where(F.col("rule_order") == order)


def alert_hy_level(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 1)


def alert_hy_z(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 2)


def alert_bbb_level(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 3)


def alert_bbb_z(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 4)


def alert_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 5)


def alert_funding_level(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 6)


def alert_funding_z(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 7)


def alert_rrp_z(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 8)


def alert_repo_z(spark: SparkSession, root: str) -> DataFrame:
    """Runs with repo input enabled."""
    return _one_rule(spark, root, 9, S.with_(include_repo=True))


def alert_regime(spark: SparkSession, root: str) -> DataFrame:
    return _one_rule(spark, root, 10)


def entity_settings_monitor(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return monitor.entity_settings_monitor(_obs(spark, root), tables.monitor_settings(spark, root), settings)


# ------------------------------------------------------------ reports


def _entities(spark, root):
    return tables.entities(spark, root)


def snapshot(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.snapshot(_run(spark, root, settings), _entities(spark, root), settings)


def format_latest(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return snapshot(spark, root, settings).select("entity_id", "signal", "text")


def regime_summary(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.regime_summary(_run(spark, root, settings), _entities(spark, root))


def chart_series(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.chart_series(_run(spark, root, settings), settings)


def overlay_bands(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.overlay_bands(_run(spark, root, settings), settings)


def threshold_levels(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.threshold_levels(tables.monitor_settings(spark, root), _entities(spark, root), settings)


def format_thresholds(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.format_thresholds(threshold_levels(spark, root, settings))


def alert_gate(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.alert_gate(stress_alerts(spark, root, settings), _entities(spark, root), settings.send_only_on_alert)


def alert_digest(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    run = _run(spark, root, settings)
    run.share = True
    return reports.alert_digest(run, run.alerts(), _entities(spark, root), settings)


def subscriber_recipients(spark: SparkSession, root: str) -> DataFrame:
    return reports.subscriber_recipients(tables.subscriptions(spark, root))


def alert_outbox(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    gate = alert_gate(spark, root, settings)
    return reports.alert_outbox(gate, subscriber_recipients(spark, root), settings)


def regime_transitions(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return reports.regime_transitions(_run(spark, root, settings).stress)


# ------------------------------------------------------------ history and desk views


def monitor_backfill(spark: SparkSession, root: str, dates: Optional[Sequence[dt.date]] = None, settings: MonitorSettings = S) -> DataFrame:
    return history.monitor_backfill(_obs(spark, root), dates or default_backfill_dates(), settings)


def point_in_time_alerts(spark: SparkSession, root: str, dates: Optional[Sequence[dt.date]] = None, settings: MonitorSettings = S) -> DataFrame:
    return history.point_in_time_alerts(_obs(spark, root), dates or default_backfill_dates(), settings)


def alert_changes(
    spark: SparkSession, root: str, previous: dt.date = dt.date(2026, 12, 30), current: dt.date = dt.date(2026, 12, 31), settings: MonitorSettings = S
) -> DataFrame:
    return history.alert_changes(_obs(spark, root), previous, current, settings)


def revision_impact(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return history.revision_impact(_obs(spark, root), settings)


def top_stressed_entities(spark: SparkSession, root: str, k: int = 20, settings: MonitorSettings = S) -> DataFrame:
    return analytics.top_stressed_entities(_run(spark, root, settings).stress, _entities(spark, root), k)


def stress_score_quantiles(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return analytics.stress_score_quantiles(_run(spark, root, settings).stress)


def regime_counts_by_date(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return analytics.regime_counts_by_date(_run(spark, root, settings).stress)


def approx_alerting_entities(spark: SparkSession, root: str, dates: Optional[Sequence[dt.date]] = None, settings: MonitorSettings = S) -> DataFrame:
    return analytics.approx_alerting_entities(monitor_backfill(spark, root, dates, settings))


# ------------------------------------------------------------ responses and decoders


def _resp(spark, root):
    return tables.responses(spark, root)


def _cat(spark, root):
    return tables.catalog(spark, root)


def ingest_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    return resp.ingest_landed_responses(_resp(spark, root))


def classify_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    return resp.classify_fetch_errors(_resp(spark, root))


def select_response(spark: SparkSession, root: str) -> DataFrame:
    return resp.select_response(_resp(spark, root))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return resp.fetch_health(resp.select_response(_resp(spark, root)))


def fred_observations(spark: SparkSession, root: str) -> DataFrame:
    return decoders.fred_observations(_resp(spark, root))


def reference_rates(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return decoders.reference_rates(_resp(spark, root), _cat(spark, root), settings.as_of, settings.lookback_days)


def key_filter(spark: SparkSession, root: str, target: str = "SOFR") -> DataFrame:
    return decoders.key_filter(_resp(spark, root), target)


def coerce_date(spark: SparkSession, root: str) -> DataFrame:
    return decoders.rate_fields(_resp(spark, root)).select("response_id", "pos", "obs_date")


def coerce_float(spark: SparkSession, root: str) -> DataFrame:
    return decoders.rate_fields(_resp(spark, root)).select("response_id", "pos", "value")


def repo_operations(spark: SparkSession, root: str) -> DataFrame:
    return decoders.repo_operations(_resp(spark, root))


def split_operation_type(spark: SparkSession, root: str) -> DataFrame:
    return decoders.split_operation_type(_resp(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return decoders.daily_totals(_resp(spark, root))


def repo_totals_by_key(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return decoders.repo_totals_by_key(_resp(spark, root), _cat(spark, root), settings.as_of, settings.lookback_days)


def nested_records(spark: SparkSession, root: str) -> DataFrame:
    return decoders.nested_records(spark, _resp(spark, root))


def first_present_key(spark: SparkSession, root: str) -> DataFrame:
    return decoders.swap_keys(spark, _resp(spark, root))


def liquidity_swaps(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return decoders.liquidity_swaps(
        spark, _resp(spark, root), _cat(spark, root), settings.as_of, settings.lookback_days
    ).select("response_id", "path", "obs_date", "value")


def load_series(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    r = _resp(spark, root)
    chosen, undecided = decoders.chosen_responses(r, resp.select_response(r))
    series, _ = decoders.load_series(spark, chosen, _cat(spark, root), undecided, settings.as_of, settings.lookback_days)
    return series


def daily_stress_monitor(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    return daily.daily_stress_monitor(spark, _resp(spark, root), _cat(spark, root), settings)


# ------------------------------------------------------------ streaming


def incremental_monitor(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """Alert stream over the observation log, run to the end of its input."""
    from stress_signals.streaming import monitor as streams

    paths = streams.StreamPaths.fresh(spark, "incremental_monitor")
    return streams.incremental_monitor(spark, tables.table_path(root, "series_observations"), paths, settings)


def stream_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    from stress_signals.streaming import monitor as streams

    paths = streams.StreamPaths.fresh(spark, "stream_fetch_health")
    return streams.stream_fetch_health(spark, tables.table_path(root, "api_responses"), paths)


def stream_decode_responses(spark: SparkSession, root: str) -> DataFrame:
    from stress_signals.streaming import monitor as streams

    paths = streams.StreamPaths.fresh(spark, "stream_decode_responses")
    return streams.stream_decode_responses(spark, tables.table_path(root, "api_responses"), _cat(spark, root), paths)


def report_email_render(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """Each entity's report mail as HTML with inline SVG charts."""
    run = _run(spark, root, settings)
    run.share = True
    ents = _entities(spark, root)
    digest = reports.alert_digest(run, run.alerts(), ents, settings)
    phrases = format_thresholds(spark, root, settings)
    return render.render_mail(digest, reports.snapshot(run, ents, settings), reports.chart_series(run, settings), phrases)


def stress_contributions(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """What drives each entity's stress score on each date: the weighted z terms."""
    from stress_signals.operators.stress import stress_contributions as contributions

    return contributions(_run(spark, root, settings).daily)


def alert_staleness(spark: SparkSession, root: str, stale_days: int = 5, settings: MonitorSettings = S) -> DataFrame:
    """Fired alerts with the age of the value they tested (rules have no age limit)."""
    alerts = stress_alerts(spark, root, settings)
    age = F.datediff(F.lit(settings.as_of), F.col("obs_date"))
    return alerts.select(
        "entity_id", "rule_order", "name", "severity", "obs_date", age.alias("days_old"), (age > stale_days).alias("stale")
    )


# ------------------------------------------------------------ revisions, fetch checks and evaluation


def observation_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the log has held, with the time in which it did."""
    return value_versions(_obs(spark, root))


def reconcile_fetched_series(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """Whether the log holds what the landed responses said, per entity and series."""
    matched = fetch_checks.matched_values(load_series(spark, root, settings), _obs(spark, root), _cat(spark, root), settings)
    return fetch_checks.reconcile_fetched_series(matched)


def refetch_plan(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """Date ranges to fetch again, where an entity lacks what others have."""
    return fetch_checks.refetch_plan(load_series(spark, root, settings), _resp(spark, root))


def entity_regime_history(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """The runs of days that each entity spent in one regime."""
    return reports.entity_regime_history(stress_panel(spark, root, settings))


def alert_rule_backtest(
    spark: SparkSession, root: str, dates: Optional[Sequence[dt.date]] = None, settings: MonitorSettings = evaluation.EVALUATION
) -> DataFrame:
    """How often each rule fired on past run dates, and how often spreads then widened."""
    return evaluation.alert_rule_backtest(_obs(spark, root), dates or evaluation.backtest_dates(), settings)


def fit_stress_weights(spark: SparkSession, root: str, settings: MonitorSettings = evaluation.EVALUATION) -> DataFrame:
    """Weights of the stress score learned from what spreads did afterwards."""
    return evaluation.fit_stress_weights(_run(spark, root, settings), settings.as_of)


def calibrate_alert_levels(spark: SparkSession, root: str, settings: MonitorSettings = evaluation.EVALUATION) -> DataFrame:
    """Alert levels that an entity's own history seldom reached."""
    return calibration.calibrate_alert_levels(signal_panel(spark, root, settings))


def configured_report_run(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """The messages of a whole daily run in which every entity has its own settings."""
    return configured.configured_report_run(
        spark, _resp(spark, root), _cat(spark, root), _entities(spark, root), tables.subscriptions(spark, root), tables.monitor_settings(spark, root), settings
    ).outbox


def alert_lineage(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """The values and responses behind every alert of the daily run."""
    return lineage.alert_lineage(materialize(lineage.traced_series(spark, _resp(spark, root), _cat(spark, root), settings)), settings)


def alert_headroom(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """How far spreads or rates would have to jump in one day before each rule fires."""
    return what_if.alert_headroom(_obs(spark, root), settings)


def alert_outlook(spark: SparkSession, root: str, settings: MonitorSettings = S) -> DataFrame:
    """How likely each rule is to fire within a week, judged by every past week's moves."""
    return what_if.alert_outlook(_obs(spark, root), settings)
