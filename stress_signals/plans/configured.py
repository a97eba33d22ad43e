"""The daily run under each entity's own settings, from landed responses to addressed mails.

As the weekday job, but an entity's settings row decides how far back its series
reach, how long its rolling window is, whether repo totals count, at which levels
its rules fire and its charts mark stress, and whether it reports on quiet days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, REPO_TOTAL, MonitorSettings
from stress_signals.plans import reports
from stress_signals.plans.daily import quarantine, todays_fetches
from stress_signals.plans.monitor import ALERT_COLUMNS, entity_run
from stress_signals.plans.render import render_mail
from stress_signals.plans.storage import write_run
from stress_signals.session import materialize
from stress_signals.sources import decoders
from stress_signals.sources.responses import select_response


@dataclass
class ConfiguredRun:
    """The results of one run, by what they are written as."""

    decoded_observations: DataFrame
    quarantine: DataFrame
    alerts: DataFrame
    charts: DataFrame
    mails: DataFrame
    outbox: DataFrame


def own_series(
    spark: SparkSession, responses: DataFrame, catalog: DataFrame, settings_df: DataFrame, defaults: MonitorSettings
) -> tuple[DataFrame, DataFrame]:
    """Decoded series within each entity's own lookback, and the responses that gave none.

    All catalog rows that any entity asks for are decoded once, over the longest
    lookback in use. Repo totals of a disabled row stay with entities that include them.
    """
    own = settings_df.select(
        "entity_id",
        F.coalesce("lookback_days", F.lit(defaults.lookback_days)).alias("_days"),
        F.coalesce("include_repo", F.lit(defaults.include_repo)).alias("_repo"),
    )
    longest = max(own.agg(F.max("_days")).first()[0] or 0, defaults.lookback_days)
    is_repo = F.col("series_id") == REPO_TOTAL
    always = not catalog.where(is_repo & F.col("enabled")).isEmpty()
    wanted = catalog.withColumn("enabled", F.col("enabled") | is_repo)

    selected = materialize(select_response(todays_fetches(responses, wanted, defaults)))
    chosen, undecided = decoders.chosen_responses(responses, selected)
    series, errors = decoders.load_series(spark, chosen, wanted, undecided, defaults.as_of, longest)
    days = F.coalesce("_days", F.lit(defaults.lookback_days))
    repo = F.coalesce("_repo", F.lit(defaults.include_repo)) | F.lit(always)
    kept = series.join(own, "entity_id", "left").where((F.col("obs_date") >= F.date_sub(F.lit(defaults.as_of), days)) & (~is_repo | repo))
    return kept.select(*series.columns), quarantine(chosen, selected, errors)


def configured_report_run(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    entities: DataFrame,
    subscriptions: DataFrame,
    settings_df: DataFrame,
    defaults: MonitorSettings = DEFAULT_SETTINGS,
) -> ConfiguredRun:
    """One message per entity and recipient, and all that it rests on.

    An entity without alerts reports to all recipients if its settings say so,
    otherwise to those whose subscription asks for quiet reports.
    """
    series, failed = own_series(spark, responses, catalog, settings_df, defaults)
    series = materialize(series)
    run, levels = entity_run(series, settings_df, defaults)
    run.share = True
    alerts = materialize(run.alerts(level_columns=levels).select("entity_id", *ALERT_COLUMNS))

    quiet_too = settings_df.select("entity_id", (~F.coalesce("send_only_on_alert", F.lit(defaults.send_only_on_alert))).alias("_always"))
    gate = reports.alert_gate(alerts, entities).join(quiet_too, "entity_id", "left")
    addressed = gate.join(reports.subscriber_recipients(subscriptions), "entity_id")
    addressed = addressed.where((F.col("n_alerts") > 0) | F.col("quiet") | F.coalesce("_always", F.lit(not defaults.send_only_on_alert)))
    summary = reports.regime_summary(run, entities).select("entity_id", "regime", "prob_text")
    outbox = materialize(
        addressed.join(summary, "entity_id").select(
            "entity_id", "recipient", "tag", reports.subject(F.col("tag"), defaults.title).alias("subject"), "n_alerts", "regime", "prob_text"
        )
    )

    reported = entities.join(outbox.select("entity_id"), "entity_id", "left_semi")
    shown = defaults.with_(include_repo=True)
    charts = reports.chart_series(run, defaults, levels)
    phrases = reports.format_thresholds(reports.threshold_levels(settings_df, reported, defaults))
    mails = render_mail(reports.alert_digest(run, alerts, reported, shown), reports.snapshot(run, reported, shown), charts, phrases)
    return ConfiguredRun(series, failed, alerts, charts, mails, outbox)


def write_configured_run(run: ConfiguredRun, out_dir: str, settings: MonitorSettings = DEFAULT_SETTINGS) -> None:
    """Write every result under ``out_dir``. A rerun of a run date replaces its results, also by none."""
    for name, result in vars(run).items():
        write_run(result, f"{out_dir.rstrip('/')}/{name}", settings.as_of)
