"""Properties: results ignore row order, partitioning and repeated delivery."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from stress_signals.operators.observations import current_observations
from stress_signals.plans import monitor
from tests.compare import assert_same
from tests.helpers import LANDED, obs_df

D0 = dt.date(2026, 11, 1)

# Invented deliveries: small ids, a few dates, values that tie and repeat, NaN and null withdrawals.
delivery = st.tuples(
    st.integers(1, 3),
    st.sampled_from(["hy_oas", "bbb_oas", "sofr", "effr", "rrp_total", "HY_OAS"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.5, 6.0, 7.5, 9.0])),
    st.integers(0, 3),
)


def rows_of(items):
    return [(e, s, D0 + dt.timedelta(days=d), v, LANDED + dt.timedelta(hours=h)) for e, s, d, v, h in items]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=1, max_size=60), st.randoms())
def test_current_observations_ignore_order_and_repeats(spark, items, rnd):
    rows = rows_of(items)
    shuffled = rows[:] + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    a = current_observations(obs_df(spark, rows))
    b = current_observations(obs_df(spark, shuffled).repartition(3))
    assert_same(a, b.toPandas())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=5, max_size=80), st.randoms())
def test_alerts_ignore_order_and_partitioning(spark, items, rnd):
    rows = rows_of(items)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = monitor.stress_alerts(obs_df(spark, rows))
    b = monitor.stress_alerts(obs_df(spark, shuffled).repartition(4, F.rand()))
    assert_same(a, b.toPandas())
