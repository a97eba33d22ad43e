"""Rolling statistics over the last ``window`` non-missing values of a signal.

Warm-up follows the monitor's rule: with N non-missing values, the effective
window is w = min(window, N) and at least m = min(w, 5) values are needed. The
frame at the i-th value holds the last min(i, w) values. Deviation is the
population one (divide by the count). Frames count rows, not days.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("entity_id",)
MIN_PERIODS = 5


def rolling_stats(
    long: DataFrame,
    window,
    keys: Sequence[str] = KEYS,
    signal_col: str = "signal",
) -> DataFrame:
    """Add ``n``, ``mean``, ``sd`` and ``z`` to long rows ``(keys, signal, obs_date, value)``.

    ``window`` is an int (one window for every row, evaluated with a sliding
    row frame) or the name of an int column (a window per row, e.g. from
    per-entity settings). Rows whose value is NULL are kept with NULL
    statistics: they sit in their own window partition, so no join is needed.
    ``mean`` and ``sd`` are NULL when the frame is too small; ``z`` is NULL
    also when ``sd`` is 0.
    """
    if isinstance(window, int):
        out = _fixed_window(long, window, keys, signal_col)
    else:
        out = _per_row_window(long, window, keys, signal_col)
    ok = F.col("_ok")
    return (
        out.withColumn("mean", F.when(ok, F.col("mean")))
        .withColumn("sd", F.when(ok, F.col("sd")))
        .withColumn(
            "z",
            F.when(ok & (F.col("sd") != 0), (F.col("value") - F.col("mean")) / F.col("sd")),
        )
        .drop("_ok")
    )


def _fixed_window(long: DataFrame, window: int, keys, signal_col) -> DataFrame:
    part = [*keys, signal_col, F.col("value").isNull()]
    frame = Window.partitionBy(*part).orderBy("obs_date").rowsBetween(1 - window, Window.currentRow)
    # Same partitioning and order as the frame, so both run in one window operator
    # over one sort.
    whole = Window.partitionBy(*part).orderBy("obs_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    v = F.col("value")
    out = long.select(
        "*",
        F.count(v).over(frame).cast("int").alias("n"),
        F.avg(v).over(frame).alias("mean"),
        F.stddev_pop(v).over(frame).alias("sd"),
        F.count(v).over(whole).alias("_total"),
    )
    need = F.least(F.lit(window).cast("bigint"), F.col("_total"), F.lit(MIN_PERIODS).cast("bigint"))
    return out.withColumn("_ok", v.isNotNull() & (F.col("n") >= need)).drop("_total")


def _per_row_window(long: DataFrame, window_col: str, keys, signal_col) -> DataFrame:
    """Rolling statistics with a window length taken from a column.

    Each value is sent to the (at most ``window``) later positions whose frame
    contains it, and the frames are aggregated by target position. The work is
    the same rows x window as a sliding frame; the grouping keys start with the
    entity keys, so no exchange is added to an entity-partitioned input.
    """
    v = F.col("value")
    part = [*keys, signal_col]
    order = Window.partitionBy(*part).orderBy("obs_date")
    valued = (
        long.where(v.isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    )
    spread = valued.withColumn(
        "_t",
        F.explode(F.sequence(F.col("_rn"), F.least(F.col("_rn") + F.col(window_col) - 1, F.col("_total")))),
    )
    own = F.col("_t") == F.col("_rn")
    extra = [c for c in long.columns if c not in (*keys, signal_col, "obs_date", "value")]
    stats = spread.groupBy(*part, "_t").agg(
        F.max(F.when(own, F.col("obs_date"))).alias("obs_date"),
        F.max(F.when(own, v)).alias("value"),
        *[F.max(F.when(own, F.col(c))).alias(c) for c in extra],
        F.count(v).cast("int").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("sd"),
        F.max("_total").alias("_total"),
    )
    need = F.least(F.col(window_col).cast("bigint"), F.col("_total"), F.lit(MIN_PERIODS).cast("bigint"))
    stats = stats.withColumn("_ok", F.col("n") >= need).drop("_t", "_total")
    nulls = (
        long.where(v.isNull())
        .withColumn("n", F.lit(0))
        .withColumn("mean", F.lit(None).cast("double"))
        .withColumn("sd", F.lit(None).cast("double"))
        .withColumn("_ok", F.lit(False))
    )
    return stats.unionByName(nulls)


def dynamic_threshold(stats: DataFrame, k: float) -> Column:
    """Level matching z = k: mean + k * sd (the mean itself when sd is 0)."""
    return F.col("mean") + F.lit(float(k)) * F.col("sd")
