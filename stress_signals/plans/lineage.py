"""What each alert rests on: the values behind it and the responses that they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.config import BBB_OAS, DEFAULT_SETTINGS, EFFR, HY_MINUS_BBB, HY_OAS, REPO_TOTAL, RRP_TOTAL, SOFR, SPREAD_BPS, MonitorSettings
from stress_signals.operators.rules import RULES
from stress_signals.operators.stress import stress_contributions
from stress_signals.plans.daily import todays_fetches
from stress_signals.plans.monitor import MonitorRun
from stress_signals.session import materialize
from stress_signals.sources import decoders
from stress_signals.sources.responses import select_response

#: The series that a signal is made of.
MADE_OF = {
    HY_OAS: (HY_OAS,),
    BBB_OAS: (BBB_OAS,),
    HY_MINUS_BBB: (HY_OAS, BBB_OAS),
    SPREAD_BPS: (SOFR, EFFR),
    RRP_TOTAL: (RRP_TOTAL,),
    REPO_TOTAL: (REPO_TOTAL,),
}
#: Series whose last value is carried on to later dates.
CARRIED = (SOFR, EFFR)


def traced_series(spark: SparkSession, responses: DataFrame, catalog: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The decoded series of the daily run, each value with its response, source rank and fetch time."""
    selected = materialize(select_response(todays_fetches(responses, catalog, settings)))
    chosen, undecided = decoders.chosen_responses(responses, selected)
    rows, _ = decoders.decode_chosen(spark, chosen, catalog, undecided, settings.as_of, settings.lookback_days)
    last = F.max(F.struct("fetch_date", "fetched_at", "response_id", "seq", "value")).alias("w")
    values = rows.groupBy("entity_id", "series_id", "obs_date").agg(last).select("entity_id", "series_id", "obs_date", "w.value", "w.response_id", "w.fetched_at")
    return values.join(selected.select("response_id", "source_rank"), "response_id")


def _series_of(signal: Column) -> Column:
    return F.element_at(F.create_map(*[x for s, own in MADE_OF.items() for x in (F.lit(s), F.array(*map(F.lit, own)))]), signal)


def alert_lineage(series: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per alert and series behind the value that its rule tested.

    A rule on a signal rests on the series that make up the signal. The regime rule
    rests on those behind every z term that the score of its day has. Values are of
    the alert's date; SOFR and EFFR may be older, as they are carried forward.
    ``series`` is stored and has provenance, as ``traced_series`` gives it.
    """
    run = MonitorRun.from_settings(series.select("entity_id", "series_id", "obs_date", "value"), settings)
    run.share = True
    alerts = run.alerts().select("entity_id", "rule_order", F.col("obs_date").alias("alert_date"))
    tested = {r.order: r.metric.removesuffix("_z") for r in RULES if r.metric.removesuffix("_z") in MADE_OF}
    signal = F.element_at(F.create_map(*[F.lit(x) for pair in tested.items() for x in pair]), F.col("rule_order"))
    direct = alerts.withColumn("signal", signal).where("signal IS NOT NULL")
    terms = stress_contributions(run.daily).where("z IS NOT NULL").select("entity_id", F.col("obs_date").alias("alert_date"), "signal")
    scored = alerts.where(~F.col("rule_order").isin(*tested)).join(terms, ["entity_id", "alert_date"])
    behind = direct.unionByName(scored).select("entity_id", "rule_order", "alert_date", F.explode(_series_of(F.col("signal"))).alias("series_id")).distinct()

    held = (F.col("obs_date") == F.col("alert_date")) | (F.col("series_id").isin(*CARRIED) & (F.col("obs_date") < F.col("alert_date")))
    found = behind.join(series, ["entity_id", "series_id"]).where(held)
    latest = F.max(F.struct("obs_date", "value", "response_id", "source_rank", "fetched_at")).alias("w")
    return found.groupBy("entity_id", "rule_order", "series_id").agg(latest).select(
        "entity_id", "rule_order", "series_id", F.col("w.obs_date").alias("value_date"), "w.value", "w.response_id", "w.source_rank", "w.fetched_at"
    )
