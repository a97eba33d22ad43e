"""Report tables: snapshot, regime summary, charts, digests and the outbox.

Reports start from the entity list, not from the signals, so an entity with
no data still gets its ``n/a`` rows. Per-entity report lines are generated
with ``inline`` over a fixed line list (no join with a line table), and the
only collections are of bounded size (at most 8 snapshot lines and 10 alerts
per entity).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import (
    BBB_OAS,
    DEFAULT_SETTINGS,
    HY_MINUS_BBB,
    HY_OAS,
    REPO_TOTAL,
    RRP_TOTAL,
    SCORE_CRISIS_LEVEL,
    SCORE_STRESS_LEVEL,
    SPREAD_BPS,
    STRESS_PROB,
    STRESS_SCORE,
    MonitorSettings,
)
from stress_signals.functions.scalar import dated_text, fixed, grouped, percent, threshold_phrase
from stress_signals.operators.observations import trailing_days
from stress_signals.operators.rules import Levels, default_levels
from stress_signals.plans.monitor import MonitorRun

KEYS = ("entity_id",)

# Snapshot lines: (row_order, label, signal) -- the signal names the value shown.
SNAPSHOT_LINES = (
    (1, "HY OAS", HY_OAS),
    (2, "BBB OAS", BBB_OAS),
    (3, "HY - BBB", HY_MINUS_BBB),
    (4, "SOFR-EFFR spread", SPREAD_BPS),
    (5, "RRP total", "rrp_total_z"),
    (6, "Repo total", REPO_TOTAL),
    (7, "Stress score", STRESS_SCORE),
    (8, "Stress probability", STRESS_PROB),
)


def snapshot_text(signal: Column, value: Column) -> Column:
    """The value in its snapshot format."""
    return (
        F.when(signal.isin(HY_OAS, BBB_OAS, HY_MINUS_BBB), F.concat(fixed(value, 2), F.lit("%")))
        .when(signal == SPREAD_BPS, F.concat(fixed(value, 1), F.lit(" bps")))
        .when(signal == REPO_TOTAL, grouped(value, 0))
        .when(signal == STRESS_PROB, percent(value, 1))
        .otherwise(fixed(value, 2))
    )


def _long_panel(run: MonitorRun, items) -> DataFrame:
    """Unpivot chosen columns of the per-date panel: ``items`` is a list of
    (name, value column, mean column or None, sd column or None)."""
    none = F.lit(None).cast("double")
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("signal"),
                v.alias("value"),
                (m if m is not None else none).alias("mean"),
                (sd if sd is not None else none).alias("sd"),
            )
            for name, v, m, sd in items
        ]
    )
    return run.daily.select(*run.keys, "obs_date", F.inline(arr)).where(F.col("value").isNotNull())


def _on_calendar(c: Column) -> Column:
    return F.when(F.col("on_calendar"), c)


def latest_values(run: MonitorRun) -> DataFrame:
    """Latest non-missing value and date of the report signals, z-scores and stress.

    ``(keys, signal, obs_date, value)``; z-scores appear as ``<signal>_z``.
    """
    items = [(s, F.col(f"v_{s}"), None, None) for s in (HY_OAS, BBB_OAS, HY_MINUS_BBB, SPREAD_BPS, RRP_TOTAL, REPO_TOTAL)]
    items += [(f"{s}_z", F.col(f"z_{s}"), None, None) for s in (HY_OAS, BBB_OAS, HY_MINUS_BBB, SPREAD_BPS, RRP_TOTAL, REPO_TOTAL)]
    items += [(STRESS_SCORE, _on_calendar(F.col("stress_score")), None, None), (STRESS_PROB, _on_calendar(F.col("stress_prob")), None, None)]
    rows = _long_panel(run, items)
    return rows.groupBy(*run.keys, "signal").agg(
        F.max("obs_date").alias("obs_date"), F.max_by("value", "obs_date").alias("value")
    )


def _lines(entities: DataFrame, lines) -> DataFrame:
    arr = F.array(
        *[F.struct(F.lit(o).alias("row_order"), F.lit(lab).alias("label"), F.lit(s).alias("signal")) for o, lab, s in lines]
    )
    return entities.select("entity_id", F.inline(arr))


def snapshot(run: MonitorRun, entities: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One formatted latest value per snapshot line and entity, in report order.

    The repo line appears only with ``include_repo`` and when the entity has
    repo data.
    """
    latest = latest_values(run).select("entity_id", "signal", "obs_date", "value")
    rows = _lines(entities.select("entity_id"), SNAPSHOT_LINES).join(latest, ["entity_id", "signal"], "left")
    repo_line = F.col("row_order") == 6
    keep = ~repo_line | (F.lit(bool(settings.include_repo)) & F.col("value").isNotNull())
    return rows.where(keep).select(
        "entity_id",
        "row_order",
        "label",
        "signal",
        "obs_date",
        "value",
        dated_text(snapshot_text(F.col("signal"), F.col("value")), F.col("obs_date")).alias("text"),
    )


def regime_summary(run: MonitorRun, entities: DataFrame) -> DataFrame:
    """Current regime and dated probability text per entity, or n/a without a score."""
    latest = run.stress.groupBy("entity_id").agg(
        F.max("obs_date").alias("obs_date"),
        F.max_by(F.struct("stress_prob", "current_regime"), "obs_date").alias("w"),
    )
    return (
        entities.select("entity_id")
        .join(latest, "entity_id", "left")
        .select(
            "entity_id",
            F.coalesce(F.col("w.current_regime"), F.lit("n/a")).alias("regime"),
            dated_text(percent(F.col("w.stress_prob"), 1), F.col("obs_date")).alias("prob_text"),
            "obs_date",
        )
    )


def chart_specs(level: Levels, include_repo: bool = False):
    """(chart, signal, moving bands?, stress, crisis): levels, or how many deviations the bands lie off the mean."""
    repo = [(6, REPO_TOTAL, True, level("repo_z_level"), level("repo_z_level") + 0.5)] if include_repo else []
    return [
        (1, HY_OAS, False, level("hy_level"), level("hy_level") + 1.5),
        (2, BBB_OAS, False, level("bbb_level"), level("bbb_level") + 0.75),
        (3, SPREAD_BPS, False, level("spread_bps_level"), F.greatest(level("spread_bps_level") + 10.0, F.lit(20.0))),
        (4, "rrp_total_z", False, level("rrp_z_level"), level("rrp_z_level") + 0.5),
        (5, HY_MINUS_BBB, True, level("z_level"), level("z_level") + 1.0),
        *repo,
        (7, STRESS_SCORE, False, F.lit(SCORE_STRESS_LEVEL), F.lit(SCORE_CRISIS_LEVEL)),
        (8, STRESS_PROB, False, F.lit(75.0), F.lit(85.0)),
    ]


def chart_points(run: MonitorRun) -> DataFrame:
    """Every chartable point ``(keys, signal, obs_date, value, mean, sd)``.

    Signal values carry their rolling mean and deviation (for moving bands),
    the reverse-repo z-score appears as ``rrp_total_z``, and the probability is
    scaled to percent.
    """
    items = [(s, F.col(f"v_{s}"), F.col(f"m_{s}"), F.col(f"sd_{s}")) for s in (HY_OAS, BBB_OAS, HY_MINUS_BBB, SPREAD_BPS, REPO_TOTAL)]
    items += [
        ("rrp_total_z", F.col(f"z_{RRP_TOTAL}"), None, None),
        (STRESS_SCORE, _on_calendar(F.col("stress_score")), None, None),
        (STRESS_PROB, _on_calendar(F.col("stress_prob") * 100.0), None, None),
    ]
    return _long_panel(run, items)


def chart_series(run: MonitorRun, settings: MonitorSettings = DEFAULT_SETTINGS, level_columns: DataFrame | None = None) -> DataFrame:
    """Last ``chart_days`` days of each chart's signal with its stress and crisis levels.

    ``level_columns`` holds what the levels of ``run`` read, where entities have
    their own; without it the levels of ``settings`` count.

    Moving bands are computed on the full lookback and then restricted to the
    displayed dates (NULL where the frame was too small).
    """
    own = level_columns is not None
    specs = chart_specs(run.levels if own else default_levels(settings), own or settings.include_repo)
    spec_arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("chart"),
                F.lit(sig).alias("signal"),
                F.lit(bands).alias("bands"),
                lo.alias("lo"),
                hi.alias("hi"),
            )
            for c, sig, bands, lo, hi in specs
        ]
    )
    pts = chart_points(run)
    if own:
        pts = pts.join(level_columns, list(run.keys), "left")
    shown = pts.where(F.col("signal").isin(*[s[1] for s in specs]))
    with_spec = shown.withColumn(
        "spec", F.filter(spec_arr, lambda x: x.signal == F.col("signal")).getItem(0)
    )

    def band(k: Column) -> Column:
        return F.col("mean") + k * F.col("sd")

    out = with_spec.select(
        "entity_id",
        F.col("spec.chart").alias("chart"),
        "signal",
        "obs_date",
        "value",
        F.when(F.col("spec.bands"), band(F.col("spec.lo"))).otherwise(F.col("spec.lo")).alias("stress_level"),
        F.when(F.col("spec.bands"), band(F.col("spec.hi"))).otherwise(F.col("spec.hi")).alias("crisis_level"),
    )
    return trailing_days(out, settings.chart_days, keys=("entity_id", "chart"))


def overlay_bands(run: MonitorRun, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Moving threshold bands kept on the dates the signal shows in its chart."""
    bands = [(HY_MINUS_BBB, settings.z_level), (HY_MINUS_BBB, settings.z_level + 1.0)]
    if settings.include_repo:
        bands += [(REPO_TOTAL, settings.repo_z_level), (REPO_TOTAL, settings.repo_z_level + 0.5)]
    sigs = sorted({b[0] for b in bands})
    pts = chart_points(run).where(F.col("signal").isin(*sigs))
    shown = trailing_days(pts, settings.chart_days, keys=("entity_id", "signal"))
    arr = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(float(k)).alias("k")) for s, k in bands])
    return (
        shown.select("entity_id", "signal", "obs_date", "mean", "sd", F.explode(F.filter(arr, lambda b: b.s == F.col("signal"))).alias("b"))
        .select(
            "entity_id",
            "signal",
            F.col("b.k").alias("k"),
            "obs_date",
            (F.col("mean") + F.col("b.k") * F.col("sd")).alias("level"),
        )
        .where(F.col("level").isNotNull())
    )


# (signal, setting, default crisis rule, unit, decimals)
THRESHOLD_SIGNALS = (
    (HY_OAS, "hy_level"),
    (BBB_OAS, "bbb_level"),
    ("hy_oas_z", "z_level"),
    ("bbb_oas_z", "z_level"),
    (SPREAD_BPS, "spread_bps_level"),
    ("rrp_total_z", "rrp_z_level"),
    ("repo_total_z", "repo_z_level"),
    (STRESS_SCORE, None),
)


def _crisis(signal: str, stress: Column) -> Column:
    offsets = {HY_OAS: 1.5, BBB_OAS: 0.75, "hy_oas_z": 1.0, "bbb_oas_z": 1.0, "rrp_total_z": 0.5, "repo_total_z": 0.5}
    if signal == SPREAD_BPS:
        return F.greatest(stress + F.lit(10.0), F.lit(20.0))
    if signal == STRESS_SCORE:
        return F.lit(SCORE_CRISIS_LEVEL)
    return stress + F.lit(offsets[signal])


def threshold_levels(settings_df: DataFrame, entities: DataFrame, defaults: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stress and crisis level of each signal per entity, from its settings row or the defaults."""
    joined = entities.select("entity_id").join(settings_df, "entity_id", "left")
    structs = []
    for signal, setting in THRESHOLD_SIGNALS:
        if setting is None:
            stress = F.lit(SCORE_STRESS_LEVEL)
        else:
            stress = F.coalesce(F.col(setting), F.lit(float(getattr(defaults, setting))))
        structs.append(
            F.struct(F.lit(signal).alias("signal"), stress.alias("stress_level"), _crisis(signal, stress).alias("crisis_level"))
        )
    return joined.select("entity_id", F.inline(F.array(*structs)))


PHRASE_FORMATS = ((HY_OAS, "%", 2), (BBB_OAS, "%", 2), (SPREAD_BPS, "bps", 1), ("rrp_total_z", "", 2), (STRESS_SCORE, "", 2))


def format_thresholds(levels: DataFrame) -> DataFrame:
    """One phrase per entity and chart signal giving its stress and crisis levels."""
    rows = levels.where(F.col("signal").isin(*[p[0] for p in PHRASE_FORMATS]))
    phrase = None
    for s, unit, dec in PHRASE_FORMATS:
        p = threshold_phrase(F.col("stress_level"), F.col("crisis_level"), unit, dec)
        phrase = F.when(F.col("signal") == s, p) if phrase is None else phrase.when(F.col("signal") == s, p)
    return rows.select("entity_id", "signal", phrase.alias("phrase"))


def alert_gate(alerts: DataFrame, entities: DataFrame, send_only_on_alert: bool = True) -> DataFrame:
    """Whether each entity's report goes out, and with which tag."""
    counts = alerts.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    n = F.coalesce(F.col("n_alerts"), F.lit(0)).cast("bigint")
    return (
        entities.select("entity_id")
        .join(counts, "entity_id", "left")
        .select(
            "entity_id",
            n.alias("n_alerts"),
            F.when(n > 0, "ALERT").otherwise("STATUS").alias("tag"),
            ((n > 0) | F.lit(not send_only_on_alert)).alias("send"),
        )
    )


def alert_line(category: Column, severity: Column, name: Column, message: Column) -> Column:
    return F.concat(F.lit("["), F.upper(category), F.lit(" | "), F.upper(severity), F.lit("] "), name, F.lit(": "), message)


def subject(tag: Column, title: str) -> Column:
    return F.concat(F.lit("["), tag, F.lit("] "), F.lit(title))


def alert_digest(
    run: MonitorRun, alerts: DataFrame, entities: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One report per entity: tag, regime, probability, alert count and lines in rule order."""
    lines = alerts.groupBy("entity_id").agg(
        F.array_sort(
            F.collect_list(F.struct("rule_order", alert_line(F.col("category"), F.col("severity"), F.col("name"), F.col("message")).alias("line")))
        ).alias("_l")
    )
    snap = snapshot(run, entities, settings).groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.struct("row_order", F.concat(F.col("label"), F.lit(": "), F.col("text")).alias("line")))).alias("_s")
    )
    gate = alert_gate(alerts, entities, settings.send_only_on_alert)
    summary = regime_summary(run, entities)
    out = (
        gate.join(summary, "entity_id", "left")
        .join(lines, "entity_id", "left")
        .join(snap, "entity_id", "left")
        .withColumn("lines", F.coalesce(F.transform("_l", lambda x: x.line), F.array().cast("array<string>")))
        .withColumn("snapshot_lines", F.coalesce(F.transform("_s", lambda x: x.line), F.array().cast("array<string>")))
    )
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Current regime: "), F.col("regime")),
        F.concat(F.lit("Stress probability: "), F.col("prob_text")),
        F.lit("Snapshot:"),
        F.array_join(F.col("snapshot_lines"), "\n"),
        F.lit("Alerts:"),
        F.when(F.size("lines") > 0, F.array_join(F.col("lines"), "\n")).otherwise(
            F.lit("No rule fired on this run date.")
        ),
    )
    return out.select(
        "entity_id",
        subject(F.col("tag"), settings.title).alias("subject"),
        "tag",
        "regime",
        "prob_text",
        "n_alerts",
        "lines",
        body.alias("body"),
    )


# White space including no-break and other Unicode separators.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def subscriber_recipients(subscriptions: DataFrame) -> DataFrame:
    """Clean distinct addresses per entity from comma-separated recipient lists."""
    parts = subscriptions.select(
        "entity_id",
        "subscription_id",
        "send_when_quiet",
        F.explode(F.split(F.col("recipients"), ",")).alias("part"),
    )
    addr = F.lower(F.regexp_replace(F.col("part"), _EDGE_SPACE, ""))
    return (
        parts.withColumn("recipient", addr)
        .where(F.col("recipient") != "")
        .groupBy("entity_id", "recipient")
        .agg(
            F.count_distinct("subscription_id").alias("n_subscriptions"),
            F.coalesce(F.bool_or(F.coalesce(F.col("send_when_quiet"), F.lit(False))), F.lit(False)).alias("quiet"),
        )
    )


def alert_outbox(gate: DataFrame, recipients: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One message per entity report and distinct recipient.

    Entities with alerts send to every recipient; quiet entities send a status
    report only to recipients of subscriptions that asked for quiet reports
    (or to everyone when the run does not restrict reports to alerts).
    """
    alerting = F.col("n_alerts") > 0
    wants = alerting | F.col("quiet") | F.lit(not settings.send_only_on_alert)
    return (
        gate.join(recipients, "entity_id")
        .where(wants)
        .select(
            "entity_id",
            "recipient",
            "tag",
            subject(F.col("tag"), settings.title).alias("subject"),
            "n_alerts",
        )
    )


def regime_transitions(stress: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each change of daily regime per entity; the first date is not a transition."""
    w = Window.partitionBy(*keys).orderBy("obs_date")
    return (
        stress.withColumn("from_regime", F.lag("regime").over(w))
        .where(F.col("from_regime").isNotNull() & (F.col("from_regime") != F.col("regime")))
        .select(*keys, "obs_date", "from_regime", F.col("regime").alias("to_regime"), "stress_prob")
    )


def entity_regime_history(stress: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Runs of days that an entity spent in one regime. Days without a score don't break a run."""
    by_day = Window.partitionBy(*keys).orderBy("obs_date")
    within = Window.partitionBy(*keys, "regime").orderBy("obs_date")
    return (
        stress.withColumn("_run", F.row_number().over(by_day) - F.row_number().over(within))
        .groupBy(*keys, "regime", "_run")
        .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"), F.count("*").alias("n_days"))
        .select(*keys, "start_date", "end_date", "regime", "n_days")
    )
