"""Alerts of one further day against whole runs over a history with that day added."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, INPUT_SERIES
from stress_signals.plans import what_if
from stress_signals.plans.monitor import ALERT_COLUMNS, MonitorRun, clean_in_lookback
from stress_signals.sources import tables
from tests.helpers import AS_OF, day, obs_df, series_rows


def whole_runs(run, days, settings, keys):
    """The usual plan, with the history copied for every guess."""
    added = days.select(*keys, "obs_date", F.inline(F.array(*[F.struct(F.lit(s).alias("series_id"), F.col(s).alias("value")) for s in INPUT_SERIES])))
    past = days.select(*keys).join(run.clean.select("entity_id", "series_id", "obs_date", "value"), "entity_id")
    return MonitorRun.from_settings(past.unionByName(added.where(F.col("value").isNotNull())), settings, keys=keys).alerts().select(*keys, *ALERT_COLUMNS)


def small_log(spark):
    """Made up for the test: entities with long, short, flat, stopped and missing series."""
    rng = random.Random(5)

    def walk(n, start, step):
        values = [start]
        while len(values) < n:
            values.append(round(values[-1] + rng.uniform(-step, step), 2))
        return values

    rows = series_rows(1, "hy_oas", walk(100, 5.0, 0.2)) + series_rows(1, "bbb_oas", walk(90, 2.2, 0.1))
    rows += series_rows(1, "sofr", walk(99, 5.3, 0.03)) + series_rows(1, "effr", walk(99, 5.3, 0.01)) + series_rows(1, "rrp_total", walk(60, 300.0, 20.0))
    rows += series_rows(1, "repo_total", walk(100, 10.0, 3.0))
    for entity, n in enumerate([1, 3, 4, 5, 6], start=2):
        rows += series_rows(entity, "hy_oas", walk(n, 6.0, 0.5), start=90) + series_rows(entity, "sofr", walk(n, 5.0, 0.2), start=88)
    rows += series_rows(7, "hy_oas", [*walk(20, 5.0, 1.0), *[9.0] * 80]) + series_rows(7, "bbb_oas", [2.0], start=3)
    rows += series_rows(8, "rrp_total", walk(30, 100.0, 30.0)) + series_rows(9, "effr", [5.0, ..., None, 5.1])
    return obs_df(spark, rows)


def same(found, expected):
    found, expected = ({tuple(r) for r in frame.collect()} for frame in (found, expected))
    assert found == expected
    return found


@pytest.mark.parametrize("include_repo", [False, True])
def test_jumps_equal_whole_runs(spark, include_repo):
    settings = DEFAULT_SETTINGS.with_(include_repo=include_repo)
    log = small_log(spark)
    run = MonitorRun.from_settings(clean_in_lookback(log, settings), settings)
    keys = ("scenario", "entity_id", "steps")
    days = what_if.jump_days(run, settings)
    alerts = same(what_if.next_day_alerts(run, days, settings, keys).select(*keys, *ALERT_COLUMNS), whole_runs(run, days, settings, keys))
    first = {}
    for scenario, entity, steps, rule, _, _, severity, *_ in alerts:
        first[scenario, entity, rule] = min(first.get((scenario, entity, rule), (99, "")), (steps, severity))
    assert {tuple(r) for r in what_if.alert_headroom(log, settings).collect()} == {(*k, *v) for k, v in first.items()}
    assert all(steps == 0 for (scenario, _, rule), (steps, _) in first.items() if rule in ((6, 7, 8) if scenario == "credit" else (1, 2, 3, 4, 5)))


def test_replays_equal_whole_runs(spark):
    run = MonitorRun.from_settings(clean_in_lookback(small_log(spark)))
    days = what_if.replayed_days(run, DEFAULT_SETTINGS)
    keys = ("entity_id", "scenario", "n_scenarios")
    same(what_if.next_day_alerts(run, days, DEFAULT_SETTINGS, keys).select(*keys, *ALERT_COLUMNS), whole_runs(run, days, DEFAULT_SETTINGS, keys))


def test_replayed_moves(spark):
    """High-yield spreads exist on days 0, 7 and 8, funding rates from day 8 on."""
    rows = [(1, "hy_oas", day(i), v, dt.datetime(2026, 12, 31)) for i, v in ((0, 7.0), (7, 4.0), (8, 5.5))] + series_rows(1, "sofr", [5.0, 5.1], start=8)
    log = obs_df(spark, rows)
    days = what_if.replayed_days(MonitorRun.from_settings(clean_in_lookback(log)), DEFAULT_SETTINGS).collect()
    assert {(r.scenario, r.hy_oas, r.sofr, r.obs_date, r.n_scenarios) for r in days} == {
        (day(7), 2.5, 5.1, AS_OF + dt.timedelta(days=7), 3),
        (day(8), 4.0, 5.1, AS_OF + dt.timedelta(days=7), 3),
        (day(9), 4.0, 5.1, AS_OF + dt.timedelta(days=7), 3),
    }
    assert what_if.alert_outlook(log).collect() == []
    assert what_if.alert_outlook(log, DEFAULT_SETTINGS.with_(hy_level=4.0)).where("rule_order = 1").collect()[0][1:] == (1, 3, 2, 2 / 3)


def test_no_observations(spark):
    log = obs_df(spark, [])
    assert what_if.alert_headroom(log).isEmpty() and what_if.alert_outlook(log).isEmpty()


def test_given_tables_equal_whole_runs(spark, data_root):
    log = tables.observations(spark, os.path.join(data_root, "sf0.001"))
    run = MonitorRun.from_settings(clean_in_lookback(log))
    days = what_if.jump_days(run, DEFAULT_SETTINGS).where("steps % 8 = 0")
    keys = ("scenario", "entity_id", "steps")
    assert same(what_if.next_day_alerts(run, days, DEFAULT_SETTINGS, keys).select(*keys, *ALERT_COLUMNS), whole_runs(run, days, DEFAULT_SETTINGS, keys))
