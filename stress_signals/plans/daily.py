"""The weekday run from raw landed API responses to alerts, reports and outbox.

1. For each entity and enabled catalog request, take that day's fetch: the
   attempts on the latest calendar day of ``fetched_at`` not after the run date.
2. Choose the decisive attempt (``select_response``) and decode it with the
   decoder its catalog dataset names (``load_series``).
3. Run the monitor on the decoded series instead of the observation log.
4. Write decoded rows, quarantined responses, signals, stress, alerts,
   snapshot, regime summary, digest and outbox, each partitioned by run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, MonitorSettings
from stress_signals.plans import reports
from stress_signals.plans.monitor import ALERT_COLUMNS, MonitorRun
from stress_signals.plans.storage import write_run
from stress_signals.session import materialize
from stress_signals.sources import decoders
from stress_signals.sources.nested import unreadable_bodies
from stress_signals.sources.responses import dataset_name, ingest_landed_responses, select_response


def todays_fetches(responses: DataFrame, catalog: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Attempts of each entity's latest fetch day (not after the run date) per enabled request.

    Only the attempt columns are kept -- bodies are the bulk of the table and
    are joined back by response id for the chosen attempts alone, so they never
    travel through the shuffle by (entity, request), where a busy entity would
    concentrate them on one task.
    """
    enabled = catalog.where(F.col("enabled")).select("request_id")
    attempts = responses.drop("body")
    cand = attempts.where(F.to_date("fetched_at") <= F.lit(settings.as_of)).join(enabled, "request_id", "left_semi")
    day = F.to_date("fetched_at")
    last_day = cand.groupBy("entity_id", "request_id").agg(F.max(day).alias("fetch_date"))
    return cand.join(last_day, ["entity_id", "request_id"]).where(day == F.col("fetch_date")).drop("fetch_date")


def decoded_series(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    settings: MonitorSettings = DEFAULT_SETTINGS,
):
    """``(series, selected, errors)`` of the run: decoded clean series in the lookback."""
    fetches = todays_fetches(responses, catalog, settings)
    selected = select_response(fetches)
    chosen, undecided = decoders.chosen_responses(responses, selected)
    series, errors = decoders.load_series(spark, chosen, catalog, undecided, settings.as_of, settings.lookback_days)
    return series, selected, errors


def daily_stress_monitor(
    spark: SparkSession, responses: DataFrame, catalog: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alerts of the weekday run computed from raw responses."""
    series, _, _ = decoded_series(spark, responses, catalog, settings)
    run = MonitorRun.from_settings(series, settings)
    return run.alerts().select("entity_id", *ALERT_COLUMNS)


def quarantine(responses: DataFrame, selected: DataFrame, errors: DataFrame) -> DataFrame:
    """Failed fetches and chosen responses that could not be decoded (malformed
    bodies, FRED error bodies, datasets without a decoder), with a reason."""
    failed = selected.where(F.col("status") != "ok").select(
        F.lit(None).cast("bigint").alias("response_id"),
        "entity_id",
        "request_id",
        F.concat(F.lit("fetch "), F.col("status")).alias("reason"),
    )
    chosen = responses.join(selected.where(F.col("status") == "ok").select("response_id"), "response_id", "left_semi")
    judged = ingest_landed_responses(chosen).where(F.col("status") == "malformed").select(
        "response_id", "entity_id", "request_id", "reason"
    )
    _, fred_rejects = decoders.fred_observations(chosen, with_rejects=True)
    fred_bad = fred_rejects.join(chosen.select("response_id", "request_id"), "response_id").select(
        "response_id", "entity_id", "request_id", "reason"
    )
    swaps = chosen.where(dataset_name().isin(*decoders.SWAPS))
    unread = unreadable_bodies(swaps).join(judged, "response_id", "left_anti")
    return (
        failed.unionByName(judged)
        .unionByName(unread)
        .unionByName(fred_bad)
        .unionByName(errors.select("response_id", "entity_id", "request_id", "reason"))
    )


def run_daily_job(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    entities: DataFrame,
    subscriptions: DataFrame,
    out_dir: str,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> None:
    """Run the weekday job and write every output under ``out_dir``.

    The decoded series are written first and read back, which cuts the lineage
    of the decoding stage; signals and stress are persisted while the report
    tables that share them are written. A rerun of the same run date replaces
    its partitions.
    """
    out = out_dir.rstrip("/")
    selected = materialize(select_response(todays_fetches(responses, catalog, settings)))
    responses, undecided = decoders.chosen_responses(responses, selected)
    series, errors = decoders.load_series(spark, responses, catalog, undecided, settings.as_of, settings.lookback_days)
    write_run(series, f"{out}/decoded_observations", settings.as_of)
    write_run(quarantine(responses, selected, errors), f"{out}/quarantine", settings.as_of)

    stored = spark.read.parquet(f"{out}/decoded_observations").where(F.col("as_of") == F.lit(settings.as_of)).drop("as_of")
    run = MonitorRun.from_settings(stored, settings)
    signals = run.signals.persist()
    stress = run.stress.persist()
    try:
        write_run(signals.select("entity_id", "signal", "obs_date", "value", "z"), f"{out}/signals", settings.as_of)
        write_run(stress, f"{out}/stress", settings.as_of)
        alerts = run.alerts().select("entity_id", *ALERT_COLUMNS)
        write_run(alerts, f"{out}/alerts", settings.as_of)
        stored_alerts = spark.read.parquet(f"{out}/alerts").where(F.col("as_of") == F.lit(settings.as_of)).drop("as_of")
        write_run(reports.snapshot(run, entities, settings), f"{out}/snapshot", settings.as_of)
        write_run(reports.regime_summary(run, entities), f"{out}/regime_summary", settings.as_of)
        write_run(reports.alert_digest(run, stored_alerts, entities, settings), f"{out}/digest", settings.as_of)
        gate = reports.alert_gate(stored_alerts, entities, settings.send_only_on_alert)
        recipients = reports.subscriber_recipients(subscriptions)
        write_run(reports.alert_outbox(gate, recipients, settings), f"{out}/outbox", settings.as_of)
    finally:
        signals.unpersist()
        stress.unpersist()
