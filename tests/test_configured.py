"""The daily run under own settings, written twice."""

from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS
from stress_signals.plans.configured import configured_report_run, write_configured_run
from stress_signals.plans.daily import daily_stress_monitor
from stress_signals.plans.reports import alert_gate, alert_outbox, subscriber_recipients
from stress_signals.sources import tables

OUTPUTS = {"decoded_observations", "quarantine", "alerts", "charts", "mails", "outbox"}


def inputs(spark, root):
    return [read(spark, root) for read in (tables.responses, tables.catalog, tables.entities, tables.subscriptions, tables.monitor_settings)]


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_without_settings_it_is_the_daily_job(spark, sf001):
    responses, catalog, entities, subscriptions, settings = inputs(spark, sf001)
    run = configured_report_run(spark, responses, catalog, entities, subscriptions, settings.where("false"))
    alerts = daily_stress_monitor(spark, responses, catalog).cache()
    assert same(run.alerts, alerts) and alerts.count()
    assert same(run.outbox.select("entity_id", "recipient", "tag", "subject", "n_alerts"), alert_outbox(alert_gate(alerts, entities), subscriber_recipients(subscriptions)))


def test_every_output_is_written_and_replaced(spark, sf001, tmp_path):
    responses, catalog, entities, subscriptions, settings = inputs(spark, sf001)
    # Made-up settings: half the entities fire at a low level and report on quiet days too.
    half = F.col("entity_id") % 2 == 0
    settings = entities.select("entity_id").join(settings, "entity_id", "left").withColumns(
        {"hy_level": F.when(half, 0.5).otherwise(99.0), "send_only_on_alert": ~half, "lookback_days": F.when(half, 100), "include_repo": half}
    )
    run = configured_report_run(spark, responses, catalog, entities, subscriptions, settings)
    write_configured_run(run, str(tmp_path))
    stored = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in OUTPUTS}
    assert all(df.count() for df in stored.values())
    levels = {(r.odd, r.stress_level) for r in stored["charts"].where("chart = 1").select((F.col("entity_id") % 2).alias("odd"), "stress_level").collect()}
    assert levels <= {(0, 0.5), (1, 99.0)} and levels
    assert stored["alerts"].where("rule_order = 1 AND entity_id % 2 = 1").isEmpty()
    oldest = stored["decoded_observations"].where("entity_id % 2 = 0").agg(F.min("obs_date")).first()[0]
    assert (DEFAULT_SETTINGS.as_of - oldest).days <= 100
    mails = stored["mails"].select("entity_id", "html").collect()
    assert len(mails) == stored["outbox"].select("entity_id").distinct().count()
    assert all(f"STRESS at {'0.50' if m.entity_id % 2 == 0 else '99.00'} %" in m.html for m in mails)

    calm = configured_report_run(spark, responses.where("false"), catalog, entities, subscriptions, settings.where("false"))
    write_configured_run(calm, str(tmp_path))
    assert {name for name in OUTPUTS if not spark.read.parquet(f"{tmp_path}/{name}").isEmpty()} <= {"mails", "outbox"}
