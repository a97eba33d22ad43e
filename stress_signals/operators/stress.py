"""Composite stress score, probability and regime per entity and date."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import BBB_OAS, HY_MINUS_BBB, HY_OAS, REPO_TOTAL, RRP_TOTAL, SCORE_WEIGHTS, SPREAD_BPS
from stress_signals.functions.scalar import classify_regime, logistic

KEYS = ("entity_id",)

# Signals whose dates make up the score's calendar.
SCORE_CALENDAR = (HY_OAS, BBB_OAS, HY_MINUS_BBB, SPREAD_BPS)
# Signals that count only on high-yield dates (zero elsewhere).
BASE_ONLY = (RRP_TOTAL, REPO_TOTAL)


def weighted_score(z: Callable[[str], Column], on_base: Column) -> Column:
    """Sum of the weighted z-scores, missing ones as 0, added left to right in weight order."""
    terms = [(weight, F.when(on_base, z(s)) if s in BASE_ONLY else z(s)) for s, weight in SCORE_WEIGHTS]
    return reduce(add, [F.lit(weight) * F.coalesce(term, F.lit(0.0)) for weight, term in terms])


def daily_panel(zlong: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per entity and date with every signal's value and z-score side by side.

    Columns ``v_<signal>``, ``z_<signal>``, ``m_<signal>`` and ``sd_<signal>``
    (rolling mean and deviation), ``has_<signal>`` (a row of that signal
    exists that day), plus ``stress_score``, ``n_present``,
    ``on_calendar`` (the date belongs to the score's calendar) and
    ``stress_prob``. Rules and the stress panel both read this frame, so the
    signal windows are evaluated once.
    """
    sig = F.col("signal")
    names = [s for s, _ in SCORE_WEIGHTS]
    per_date = zlong.groupBy(*keys, "obs_date").agg(
        *[F.max((sig == F.lit(s)).cast("int")).alias(f"has_{s}") for s in names],
        *[F.max(F.when(sig == F.lit(s), F.col("value"))).alias(f"v_{s}") for s in names],
        *[F.max(F.when(sig == F.lit(s), F.col("z"))).alias(f"z_{s}") for s in names],
        *[F.max(F.when(sig == F.lit(s), F.col("mean"))).alias(f"m_{s}") for s in names],
        *[F.max(F.when(sig == F.lit(s), F.col("sd"))).alias(f"sd_{s}") for s in names],
    )
    on_calendar = F.greatest(*[F.col(f"has_{s}") for s in SCORE_CALENDAR]) == 1
    on_base = F.col(f"has_{HY_OAS}") == 1

    def term(s):
        z = F.col(f"z_{s}")
        return F.when(on_base, z) if s in BASE_ONLY else z

    score = weighted_score(lambda s: F.col(f"z_{s}"), on_base)
    present = reduce(add, [term(s).isNotNull().cast("int") for s in names])
    return (
        per_date.withColumn("on_calendar", on_calendar)
        .withColumn("stress_score", F.when(F.col("on_calendar"), score))
        .withColumn("n_present", F.when(F.col("on_calendar"), present.cast("int")))
        .withColumn("stress_prob", logistic(F.col("stress_score")))
    )


def stress_score(zlong: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Weighted sum of z-scores per entity and date.

    Dates are the union of the HY, BBB, HY-BBB and funding-spread rows. A
    missing z counts as 0 and weights are not rescaled; reverse-repo and repo
    z-scores count only on dates with a high-yield row. ``n_present`` counts
    the z terms that were actually present. The terms are added left to right
    in weight order.
    """
    return scores_of(daily_panel(zlong, keys), keys)


def scores_of(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return daily.where(F.col("on_calendar")).select(*keys, "obs_date", "stress_score", "n_present")


def stress_panel(scores: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add probability, that date's regime and the current regime.

    The current regime classifies the probability on the entity's greatest date
    and repeats that one label on every row.
    """
    latest_prob = F.max_by("stress_prob", "obs_date").over(Window.partitionBy(*keys))
    return (
        scores.withColumn("stress_prob", logistic(F.col("stress_score")))
        .withColumn("regime", classify_regime(F.col("stress_prob")))
        .withColumn("current_regime", classify_regime(F.coalesce(latest_prob, F.lit(0.0))))
        .select(*keys, "obs_date", "stress_score", "stress_prob", "regime", "current_regime", "n_present")
    )


def stress_contributions(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each weighted z term of the stress score per entity and date, and its share.

    ``(keys, obs_date, signal, weight, z, contribution, share)``: the
    contribution is weight x z as it entered the score (0 for a missing z, and
    for reverse repo and repo off the high-yield calendar); the share is the
    contribution over the sum of absolute contributions (NULL when all are 0).
    One row per score date and weighted signal, so the terms add up to the score.
    """
    on_base = F.col(f"has_{HY_OAS}") == 1
    terms = []
    for s, weight in SCORE_WEIGHTS:
        z = F.col(f"z_{s}")
        used = F.when(on_base, z) if s in BASE_ONLY else z
        terms.append(
            F.struct(
                F.lit(s).alias("signal"),
                F.lit(weight).alias("weight"),
                used.alias("z"),
                (F.lit(weight) * F.coalesce(used, F.lit(0.0))).alias("contribution"),
            )
        )
    rows = daily.where(F.col("on_calendar")).select(*keys, "obs_date", "stress_score", F.inline(F.array(*terms)))
    total = F.sum(F.abs(F.col("contribution"))).over(Window.partitionBy(*keys, "obs_date"))
    return rows.withColumn("share", F.when(total > 0, F.col("contribution") / total)).select(
        *keys, "obs_date", "signal", "weight", "z", "contribution", "share"
    )
