"""Hand-worked rolling z-scores, including the warm-up and flat-window cases."""

import pytest
from pyspark.sql import functions as F

from stress_signals.operators.windows import rolling_stats
from tests.helpers import day


def zs(spark, values, window=60, per_row=False):
    rows = [(1, "s", day(i), None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "entity_id long, signal string, obs_date date, value double")
    if per_row:
        df = df.withColumn("w", F.lit(window))
    out = rolling_stats(df, "w" if per_row else window).orderBy("obs_date").collect()
    return [None if r.z is None else round(r.z, 6) for r in out]


CASES = [
    ("warm-up", [1, 2, 3, 4, 5, 6], 60, [None] * 4 + [1.414214, 1.46385]),
    ("short", [1, 2, 3], 60, [None, None, 1.224745]),
    ("one row", [7], 60, [None]),
    ("flat", [5] * 6, 60, [None] * 6),
    ("gap", [1, None, 2, 3, 4, 5], 60, [None] * 5 + [1.414214]),
    ("spike", [0, 0, 0, 0, 10], 60, [None] * 4 + [2.0]),
    ("window of 3", [1, 2, 4, 8], 3, [None, None, 1.336306, 1.336306]),
]


@pytest.mark.parametrize("per_row", [False, True], ids=["fixed", "per-row"])
@pytest.mark.parametrize("name,values,window,expected", CASES, ids=[c[0] for c in CASES])
def test_rolling_zscore_cases(spark, name, values, window, expected, per_row):
    assert zs(spark, values, window, per_row) == expected


def test_spike_band_matches_threshold(spark):
    rows = [(1, "s", day(i), float(v)) for i, v in enumerate([0, 0, 0, 0, 10])]
    df = spark.createDataFrame(rows, "entity_id long, signal string, obs_date date, value double")
    last = rolling_stats(df, 60).orderBy(F.col("obs_date").desc()).first()
    assert last.mean + 1.75 * last.sd == pytest.approx(9.0)


def test_scale_invariance_and_bound(spark):
    vals = [3.1, 2.7, 5.5, 4.4, 9.9, 1.2, 3.3, 8.8, 7.7, 0.5]
    a = zs(spark, vals, 4)
    b = zs(spark, [v * 1000 for v in vals], 4)
    assert a == b
    for i, z in enumerate(a):
        if z is not None:
            assert abs(z) <= (min(i + 1, 4) - 1) ** 0.5 + 1e-9
