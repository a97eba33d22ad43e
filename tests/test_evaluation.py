"""Versions, fetch checks, backtests, fitted weights and proposed levels against plain Python."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stress_signals import jobs
from stress_signals.operators.observations import current_observations
from stress_signals.operators.versions import observation_versions, observations_at
from stress_signals.plans import fetch_checks
from stress_signals.sources import tables
from tests.helpers import obs_df, responses_df

DAY = dt.date(2026, 3, 2)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 3, hour)


def test_versions_of_a_revised_value(spark):
    nan = float("nan")
    log = [(1, 2.0), (1, 2.0), (1, nan), (2, 2.0), (3, 3.0), (4, None), (5, 3.0), (6, 4.0), (6, 3.0), (7, 4.0)]
    rows = [(1, "hy_oas", DAY, v, at(h)) for h, v in log] + [(1, "HY_OAS", DAY, 1.0, at(1)), (2, "sofr", DAY, None, at(1))]
    found = observation_versions(obs_df(spark, rows)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.value) for r in found] == [(at(1), at(3), 2.0), (at(3), at(4), 3.0), (at(5), at(6), 3.0), (at(6), None, 4.0)]


def test_versions_give_any_past_state(spark, sf0001):
    obs = tables.observations(spark, sf0001)
    versions = observation_versions(obs).cache()
    for time in (dt.datetime(2025, 2, 1, 12), dt.datetime(2026, 7, 9), dt.datetime(2027, 6, 1)):
        then = current_observations(obs.where(F.col("ingested_at") <= F.lit(time).cast("timestamp_ntz"))).drop("ingested_at")
        held = observations_at(versions, time)
        assert then.exceptAll(held).isEmpty() and held.exceptAll(then).isEmpty()


def test_refetch_ranges(spark):
    """Day 3 is a shared holiday, entity 4 lacks the series, and one entity alone has a value on day 9."""
    days = [DAY + dt.timedelta(days=i) for i in range(10)]
    have = {1: [0, 1, 2, 4, 5, 6, 9], 2: [0, 1, 2, 4, 5, 6], 3: [0, 5]}
    series = spark.createDataFrame([(e, "sofr", days[i]) for e, own in have.items() for i in own], "entity_id long, series_id string, obs_date date")
    responses = responses_df(spark, [{"entity_id": e} for e in (1, 2, 3, 3, 4)])
    found = {(r.entity_id, r.from_date, r.to_date, r.n_dates) for r in fetch_checks.refetch_plan(series, responses).collect()}
    assert found == {(3, days[1], days[4], 3), (3, days[6], days[6], 1), (4, days[0], days[6], 6)}


def test_fetched_and_logged_values_are_matched(spark):
    day = [dt.date(2026, 12, i) for i in range(1, 6)]
    fetched = spark.createDataFrame([(1, "sofr", day[0], 1.0), (1, "sofr", day[1], 2.0), (1, "sofr", day[2], 3.0), (2, "sofr", day[0], 1.0)], "entity_id long, series_id string, obs_date date, value double")
    log = obs_df(spark, [(1, "sofr", day[0], 1.0 + 1e-7, at(1)), (1, "sofr", day[0], 1.0 + 1e-7, at(1)), (1, "sofr", day[1], 2.5, at(1)), (1, "sofr", day[4], 9.0, at(1)), (1, "effr", day[4], 9.0, at(1))])
    catalog = spark.createDataFrame([("sofr", "q", "rates", "", True), ("effr", "q", "rates", "", False)], "series_id string, request_id string, dataset string, key string, enabled boolean")
    matched = fetch_checks.matched_values(fetched, log, catalog)
    found = {r.entity_id: tuple(r)[1:] for r in fetch_checks.reconcile_fetched_series(matched).collect()}
    assert found == {1: ("sofr", 1, 1, 1, 1, 0.5, day[4]), 2: ("sofr", 0, 0, 1, 0, None, day[0])}
    assert {(r.entity_id, r.obs_date, r.fetched, r.logged) for r in fetch_checks.disagreements(matched).collect()} == {
        (1, day[1], 2.0, 2.5), (1, day[2], 3.0, None), (1, day[4], None, 9.0), (2, day[0], 1.0, None)
    }


@pytest.fixture(scope="module")
def spreads(spark, sf0001):
    """High-yield spreads of each entity by date."""
    found = defaultdict(dict)
    for r in current_observations(tables.observations(spark, sf0001)).where("series_id = 'hy_oas'").collect():
        found[r.entity_id][r.obs_date] = r.value
    return found


def widened(own: dict, day: dt.date, first: dt.date) -> bool | None:
    """Whether spreads rose by half a point in the four weeks after a day; None if that can't be told."""
    before = [d for d in own if first <= d <= day]
    ahead = [v for d, v in own.items() if day < d <= day + dt.timedelta(days=28)]
    return max(ahead) - own[max(before)] >= 0.5 if before and ahead else None


def test_regime_runs(spark, sf0001):
    days = defaultdict(list)
    for r in jobs.stress_panel(spark, sf0001).collect():
        days[r.entity_id].append((r.obs_date, r.regime))
    expected = set()
    for entity, own in days.items():
        for regime, run in itertools.groupby(sorted(own), key=lambda d: d[1]):
            run = list(run)
            expected.add((entity, run[0][0], run[-1][0], regime, len(run)))
    assert {tuple(r) for r in jobs.entity_regime_history(spark, sf0001).collect()} == expected
