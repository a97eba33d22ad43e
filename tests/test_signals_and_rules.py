"""Hand-worked calendars, stress score and alert rules on invented series."""

import pytest
from pyspark.sql import functions as F

from stress_signals.config import MonitorSettings
from stress_signals.operators import align, stress
from stress_signals.plans import monitor
from stress_signals.plans.monitor import MonitorRun
from tests.helpers import AS_OF, LANDED, day, obs_df, series_rows


def run_of(spark, rows, **settings):
    s = MonitorSettings(**settings)
    return MonitorRun.from_settings(monitor.clean_in_lookback(obs_df(spark, rows), s), s)


def test_asof_spread_fills_only_rate_dates(spark):
    rows = [
        (1, "sofr", day(1), 5.25, LANDED),
        (1, "effr", day(2), 5.125, LANDED),
        (1, "sofr", day(3), 5.50, LANDED),
        (1, "effr", day(3), 5.25, LANDED),
        (1, "hy_oas", day(4), 4.0, LANDED),
        (1, "effr", day(5), 5.375, LANDED),
    ]
    run = run_of(spark, rows)
    got = {r.obs_date: r.spread_bps for r in align.asof_spread(run.filled).collect()}
    assert set(got) == {day(1), day(2), day(3), day(5)}
    assert got[day(1)] is None
    assert got[day(2)] == pytest.approx(12.5)
    assert got[day(3)] == pytest.approx(25.0)
    assert got[day(5)] == pytest.approx(12.5)


def test_stress_score_cases(spark):
    z = spark.createDataFrame(
        [
            (1, "hy_oas", day(1), 2.0),
            (1, "bbb_oas", day(1), 1.0),
            (1, "hy_minus_bbb", day(1), 1.5),
            (1, "sofr_effr_spread_bps", day(1), 2.0),
            (1, "rrp_total", day(1), 1.0),
            (1, "sofr_effr_spread_bps", day(2), 2.0),
            (1, "rrp_total", day(2), 3.0),
            (1, "hy_oas", day(3), None),
            (1, "rrp_total", day(4), 3.0),
        ],
        "entity_id long, signal string, obs_date date, z double",
    )
    for c in ("value", "mean", "sd"):
        z = z.withColumn(c, F.lit(None).cast("double"))
    panel = {r.obs_date: r for r in stress.stress_panel(stress.stress_score(z)).collect()}
    assert set(panel) == {day(1), day(2), day(3)}
    assert panel[day(1)].stress_score == pytest.approx(1.55)
    assert panel[day(1)].stress_prob == pytest.approx(0.824914, abs=1e-6)
    assert panel[day(1)].regime == "STRESS"
    assert panel[day(2)].stress_score == pytest.approx(0.30)
    assert panel[day(2)].stress_prob == pytest.approx(0.574443, abs=1e-6)
    assert panel[day(2)].regime == "NORMAL"
    assert panel[day(3)].stress_score == 0.0 and panel[day(3)].stress_prob == 0.5
    assert panel[day(1)].n_present == 5 and panel[day(2)].n_present == 1 and panel[day(3)].n_present == 0


def alerts(spark, rows, **settings):
    s = MonitorSettings(**settings)
    out = monitor.stress_alerts(obs_df(spark, rows), s).collect()
    return {r.rule_order: r for r in out}


@pytest.mark.parametrize("x,expected", [(5.99, None), (6.0, "medium"), (7.5, "high")])
def test_hy_level(spark, x, expected):
    got = alerts(spark, series_rows(1, "hy_oas", [x]))
    assert (got[1].severity if 1 in got else None) == expected


def test_bbb_level_is_medium(spark):
    got = alerts(spark, series_rows(1, "bbb_oas", [9.0]))
    assert got[3].severity == "medium"


def test_funding_spread_binary_noise(spark):
    quiet = series_rows(1, "sofr", [5.43]) + series_rows(1, "effr", [5.33])
    loud = series_rows(2, "sofr", [5.40]) + series_rows(2, "effr", [5.30])
    out = monitor.stress_alerts(obs_df(spark, quiet + loud)).where(F.col("rule_order") == 6).collect()
    assert [(r.entity_id, r.severity) for r in out] == [(2, "medium")]


def test_single_hy_spike(spark):
    got = alerts(spark, series_rows(1, "hy_oas", [4.0] * 7 + [8.0]))
    assert got[1].severity == "high"
    assert got[2].severity == "high" and got[2].value == pytest.approx(2.645751, abs=1e-6)
    assert got[10].severity == "medium" and got[10].value == pytest.approx(0.716266, abs=1e-6)
    assert set(got) == {1, 2, 10}


def test_run_rule_uses_latest_values_across_gaps(spark):
    # a z-score run 1.8, 1.9, 2.0 after a long flat history makes R2 medium
    base = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    got = alerts(spark, series_rows(1, "hy_oas", base + [2.0, 2.2, 2.5]))
    assert 2 in got
    assert got[2].obs_date == day(12)


def test_entities_do_not_interact(spark):
    a = series_rows(1, "hy_oas", [4.0] * 7 + [8.0])
    b = series_rows(2, "hy_oas", [5.0, 5.1, 5.0])
    both = alerts_by_entity(spark, a + b)
    alone = alerts_by_entity(spark, a)
    assert both[1] == alone[1]


def alerts_by_entity(spark, rows):
    out = {}
    for r in monitor.stress_alerts(obs_df(spark, rows)).collect():
        out.setdefault(r.entity_id, set()).add((r.rule_order, r.severity, round(r.value, 9)))
    return out


def test_revision_and_withdrawal(spark):
    rows = series_rows(1, "hy_oas", [6.5])
    later = [(1, "hy_oas", day(0), float("nan"), LANDED.replace(hour=19))]
    assert 1 in alerts(spark, rows)
    assert alerts(spark, rows + later) == {}


def test_repo_rule_needs_repo_input(spark):
    rows = series_rows(1, "repo_total", [1.0] * 10 + [100.0])
    assert 9 not in alerts(spark, rows)
    assert 9 in alerts(spark, rows, include_repo=True)


def test_as_of_excludes_later_rows(spark):
    rows = series_rows(1, "hy_oas", [6.5]) + [(1, "hy_oas", AS_OF.replace(year=2027), 9.0, LANDED)]
    got = alerts(spark, rows)
    assert got[1].value == 6.5


def test_opt_in_spread_rounding_absorbs_binary_noise(spark):
    rows = series_rows(1, "sofr", [5.43]) + series_rows(1, "effr", [5.33])
    assert 6 not in alerts(spark, rows)
    assert alerts(spark, rows, spread_decimals=6)[6].value == 10.0


def test_contributions_add_up_to_the_score(spark, sf0001):
    from stress_signals import jobs

    contrib = jobs.stress_contributions(spark, sf0001)
    sums = contrib.groupBy("entity_id", "obs_date").agg(F.sum("contribution").alias("total"))
    panel = jobs.stress_panel(spark, sf0001).select("entity_id", "obs_date", "stress_score")
    worst = sums.join(panel, ["entity_id", "obs_date"]).select(F.max(F.abs(F.col("total") - F.col("stress_score")))).first()[0]
    assert worst is not None and worst < 1e-9
    assert contrib.count() == panel.count() * 6
