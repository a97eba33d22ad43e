"""Alerts of one further day, for many guesses of what that day brings.

The history of an entity is the same under every guess, so it is summed up once:
the moments of each signal's last values, and its latest z-scores. A guess then
costs one row, not a copy of the history, and gives the same alerts as a run over
all days would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import (
    BBB_OAS,
    DEFAULT_SETTINGS,
    EFFR,
    HY_MINUS_BBB,
    HY_OAS,
    INPUT_SERIES,
    REPO_TOTAL,
    RRP_TOTAL,
    SOFR,
    SPREAD_BPS,
    STRESS_PROB,
    Z_SIGNALS,
    MonitorSettings,
)
from stress_signals.functions.scalar import logistic
from stress_signals.operators import align, rules
from stress_signals.operators.stress import weighted_score
from stress_signals.operators.windows import MIN_PERIODS
from stress_signals.plans.monitor import MonitorRun, clean_in_lookback

#: What one step of a jump adds to a series, by scenario.
JUMPS = {"credit": {HY_OAS: 0.125, BBB_OAS: 0.0625}, "funding": {SOFR: 0.0125}}
JUMP_STEPS = 24
HORIZON_DAYS = 7


def _with_value(seen: Column, value: Column) -> Column:
    """Count, total, mean and summed squared deviations after one more value; equal values leave exactly 0."""
    n = seen["n"] + F.lit(1.0)
    off = value - seen["mean"]
    return F.struct(
        n.alias("n"),
        (seen["total"] + value).alias("total"),
        (seen["mean"] + off / n).alias("mean"),
        (seen["squares"] + off * (off - off / n)).alias("squares"),
    )


def signal_history(run: MonitorRun, window: int) -> DataFrame:
    """Per entity, ``past``: for each signal the moments of its last ``window - 1`` values and its latest z-scores, newest first.

    A further day makes the series longer by one, and a short series then needs
    one more value before its first z-score; earlier ones no longer count.
    """
    signal = Window.partitionBy(*run.keys, "signal")
    newest = signal.orderBy(F.col("obs_date").desc())
    known = run.signals.where(F.col("value").isNotNull() & F.col("signal").isin(*Z_SIGNALS))
    need = F.least(F.lit(window), F.count("*").over(signal) + 1, F.lit(MIN_PERIODS))
    placed = known.withColumn("_place", F.row_number().over(newest)).withColumn("z", F.when(F.col("n") >= need, F.col("z")))
    placed = placed.withColumn("_z_place", F.count("z").over(newest.rowsBetween(Window.unboundedPreceding, 0)))
    recent = F.when(F.col("_place") < window, F.struct("obs_date", "value"))
    scored = F.when(F.col("z").isNotNull() & (F.col("_z_place") <= rules.RUN_LENGTH), F.struct("obs_date", "z"))
    lists = placed.groupBy(*run.keys, "signal").agg(
        F.sort_array(F.collect_list(recent)).alias("recent"), F.sort_array(F.collect_list(scored), asc=False).alias("scores")
    )
    none = F.struct(*[F.lit(0.0).alias(name) for name in ("n", "total", "mean", "squares")])
    moments = F.aggregate("recent", none, lambda seen, day: _with_value(seen, day["value"]))
    entry = F.struct("signal", F.struct(moments.alias("moments"), "scores"))
    return lists.groupBy(*run.keys).agg(F.map_from_entries(F.collect_list(entry)).alias("past"))


def next_day_alerts(run: MonitorRun, days: DataFrame, settings: MonitorSettings, keys: Sequence[str]) -> DataFrame:
    """Alerts of each entity's history in ``run`` with one further day.

    ``days`` has ``keys`` (the entity among them), ``obs_date`` after all days of
    the run, and a column for each input series; a series that the entity has
    must have a value there.
    """
    spread = (F.col(SOFR) - F.col(EFFR)) * F.lit(100.0)
    if settings.spread_decimals is not None:
        spread = F.round(spread, settings.spread_decimals)
    values = {
        HY_OAS: F.col(HY_OAS),
        BBB_OAS: F.col(BBB_OAS),
        HY_MINUS_BBB: F.col(HY_OAS) - F.col(BBB_OAS),
        SPREAD_BPS: spread,
        RRP_TOTAL: F.col(RRP_TOTAL),
        REPO_TOTAL: F.when(F.lit(settings.include_repo), F.col(REPO_TOTAL)),
    }
    known = days.select(
        *keys,
        "obs_date",
        (align.has_credit() | align.has_rate()).alias("on_calendar"),
        *[value.alias(f"v_{s}") for s, value in values.items()],
    ).join(signal_history(run, settings.window), list(run.keys), "left")
    grown = known.withColumns({f"_{s}": _with_value(F.col("past")[s]["moments"], F.col(f"v_{s}")) for s in values})

    def z_score(s: str) -> Column:
        seen = F.col(f"_{s}")
        deviation = F.sqrt(seen["squares"] / seen["n"])
        return F.when(deviation != 0, (F.col(f"v_{s}") - seen["total"] / seen["n"]) / deviation)

    scored = grown.withColumns({f"z_{s}": z_score(s) for s in values})
    score = weighted_score(lambda s: F.col(f"z_{s}"), F.col(f"v_{HY_OAS}").isNotNull())
    none = F.array().cast("array<struct<obs_date:date,z:double>>")

    def latest_scores(s: str) -> Column:
        today = F.when(F.col(f"z_{s}").isNotNull(), F.struct("obs_date", F.col(f"z_{s}").alias("z")))
        return F.concat(F.array_compact(F.array(today)), F.coalesce(F.col("past")[s]["scores"], none))

    listed = scored.withColumns(
        {**{f"zs_{s}": latest_scores(s) for s in values}, f"v_{STRESS_PROB}": F.when(F.col("on_calendar"), logistic(score))}
    )
    stats = []
    for metric in rules.RULE_METRICS:
        if metric.endswith("_z"):
            zs = F.col(f"zs_{metric[:-2]}")
            latest = F.get(zs, F.lit(0))
            stats += [latest["z"].alias(f"{metric}__x"), latest["obs_date"].alias(f"{metric}__d")]
            for n in sorted({r.run_n for r in rules.RULES if r.metric == metric and r.run_n}):
                last = F.slice(zs, 1, n)
                stats += [F.size(last).alias(f"{metric}__c{n}"), F.array_min(last["z"]).alias(f"{metric}__m{n}")]
        else:
            stats += [F.col(f"v_{metric}").alias(f"{metric}__x"), F.col("obs_date").alias(f"{metric}__d")]
    return rules.evaluate_rules(listed.select(*keys, *stats), rules.default_levels(settings), keys=keys)


def jump_days(run: MonitorRun, settings: MonitorSettings) -> DataFrame:
    """The day after the run under each scenario and number of steps: latest values, and the jump on top."""
    latest = run.partitioned.groupBy("entity_id").agg(
        *[F.max_by("value", F.when(F.col("series_id") == s, F.col("obs_date"))).alias(s) for s in INPUT_SERIES]
    )
    cases = F.array(*[F.struct(F.lit(name).alias("scenario"), *[F.lit(jump.get(s, 0.0)).alias(f"_{s}") for s in INPUT_SERIES]) for name, jump in JUMPS.items()])
    steps = latest.select("*", F.inline(cases)).withColumn("steps", F.explode(F.sequence(F.lit(0), F.lit(JUMP_STEPS))))
    return steps.select(
        "scenario",
        "entity_id",
        "steps",
        F.date_add(F.lit(settings.as_of), 1).alias("obs_date"),
        *[(F.col(s) + F.col("steps") * F.col(f"_{s}")).alias(s) for s in INPUT_SERIES],
    )


def alert_headroom(obs: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The smallest jump within a day at which each rule fires, in steps; none needed is 0. Rules that no jump sets off have no row."""
    run = MonitorRun.from_settings(clean_in_lookback(obs, settings), settings)
    alerts = next_day_alerts(run, jump_days(run, settings), settings, ("scenario", "entity_id", "steps"))
    first = alerts.groupBy("scenario", "entity_id", "rule_order").agg(F.min(F.struct("steps", "severity")).alias("first"))
    return first.select("scenario", "entity_id", "rule_order", "first.steps", "first.severity")


def replayed_days(run: MonitorRun, settings: MonitorSettings, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The day ``horizon`` days ahead, if series moved as they did up to each past ``scenario`` date.

    A series without a value on either side of a move stays where it is.
    """
    day = F.unix_date("obs_date")
    entity = Window.partitionBy("entity_id")
    now = entity.orderBy(day).rangeBetween(Window.unboundedPreceding, 0)
    before = entity.orderBy(day).rangeBetween(Window.unboundedPreceding, -horizon)
    whole = entity.orderBy(day).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scored = align.has_credit() | align.has_rate()

    def moved(s: str) -> Column:
        move = F.last(s, ignorenulls=True).over(now) - F.last(s, ignorenulls=True).over(before)
        return F.round(F.last(s, ignorenulls=True).over(whole) + F.coalesce(move, F.lit(0.0)), 2)

    days = run.wide.select(
        "entity_id",
        F.col("obs_date").alias("scenario"),
        scored.alias("_scored"),
        F.min(F.when(scored, F.col("obs_date"))).over(whole).alias("_first"),
        *[moved(s).alias(s) for s in INPUT_SERIES],
    )
    full = days.where(F.col("_scored") & (F.date_sub("scenario", horizon) >= F.col("_first"))).drop("_scored", "_first")
    return full.select("*", F.date_add(F.lit(settings.as_of), horizon).alias("obs_date"), F.count("*").over(entity).alias("n_scenarios"))


def alert_outlook(obs: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """In how many replays of past moves each rule fires ``horizon`` days ahead. Rules that never do have no row."""
    run = MonitorRun.from_settings(clean_in_lookback(obs, settings), settings)
    alerts = next_day_alerts(run, replayed_days(run, settings, horizon), settings, ("entity_id", "scenario", "n_scenarios"))
    fired = alerts.groupBy("entity_id", "rule_order", "n_scenarios").agg(F.count("*").alias("n_fired"))
    return fired.select("entity_id", "rule_order", "n_scenarios", "n_fired", (F.col("n_fired") / F.col("n_scenarios")).alias("probability"))
