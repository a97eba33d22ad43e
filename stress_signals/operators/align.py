"""Calendar alignment of an entity's series.

Each series has its own calendar. Three alignments coexist and must not be
merged into one filled calendar:

* exact: HY minus BBB exists only where both are present on the same date;
* as-of: SOFR and EFFR are carried forward, but only onto dates that have one
  of the two rates;
* zero-filled: reverse-repo and repo z-scores enter the stress score only on
  high-yield dates.

All of them work on the wide frame (one row per entity and date), which a
grouped aggregation builds without a join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import (
    BBB_OAS,
    EFFR,
    HY_MINUS_BBB,
    HY_OAS,
    INPUT_SERIES,
    REPO_TOTAL,
    RRP_TOTAL,
    SOFR,
    SPREAD_BPS,
)

KEYS = ("entity_id",)


def align_series(clean: DataFrame, keys: Sequence[str] = KEYS, series: Sequence[str] = INPUT_SERIES) -> DataFrame:
    """One row per entity and date present in any series, one column per series.

    A full outer alignment on the union of calendars, written as a conditional
    aggregation so it needs no join and no extra exchange once the input is
    partitioned by entity.
    """
    sid, val = F.col("series_id"), F.col("value")
    return clean.groupBy(*keys, "obs_date").agg(
        *[F.max(F.when(sid == F.lit(s), val)).alias(s) for s in series]
    )


def has_rate() -> Column:
    return F.col(SOFR).isNotNull() | F.col(EFFR).isNotNull()


def has_credit() -> Column:
    return F.col(HY_OAS).isNotNull() | F.col(BBB_OAS).isNotNull()


def with_rates_filled(
    wide: DataFrame, keys: Sequence[str] = KEYS, spread_decimals=None, with_sources: bool = False
) -> DataFrame:
    """Add ``sofr_ff``, ``effr_ff`` and ``spread_bps`` on rate dates.

    Each rate is carried forward with no limit over the dates that have SOFR or
    EFFR; dates with neither rate do not take part (they sit in another window
    partition), and leading gaps stay NULL. ``spread_decimals`` optionally
    rounds the spread (half up) to absorb binary noise in the difference.
    ``with_sources`` also adds ``sofr_src`` and ``effr_src``: the dates the
    carried values come from.
    """
    w = (
        Window.partitionBy(*keys, "_rate_day")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = wide.withColumn("_rate_day", has_rate())
    filled = filled.withColumn("sofr_ff", F.when(F.col("_rate_day"), F.last(SOFR, ignorenulls=True).over(w)))
    filled = filled.withColumn("effr_ff", F.when(F.col("_rate_day"), F.last(EFFR, ignorenulls=True).over(w)))
    if with_sources:
        for rate in (SOFR, EFFR):
            src = F.last(F.when(F.col(rate).isNotNull(), F.col("obs_date")), ignorenulls=True).over(w)
            filled = filled.withColumn(f"{rate}_src", F.when(F.col("_rate_day"), src))
    spread = (F.col("sofr_ff") - F.col("effr_ff")) * F.lit(100.0)
    if spread_decimals is not None:
        spread = F.round(spread, spread_decimals)
    return filled.withColumn("spread_bps", spread).drop("_rate_day")


def series_difference(wide: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """HY minus BBB on every date of either series; NULL unless both exist."""
    return wide.where(has_credit()).select(
        *keys, "obs_date", (F.col(HY_OAS) - F.col(BBB_OAS)).alias("value")
    )


def asof_spread(filled: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """SOFR minus EFFR in basis points on every rate date, each side as of that date."""
    return filled.where(has_rate()).select(*keys, "obs_date", "sofr_ff", "effr_ff", "spread_bps")


def to_signals(filled: DataFrame, include_repo, keys: Sequence[str] = KEYS, with_sources: bool = False) -> DataFrame:
    """Wide frame -> long signal rows ``(keys, signal, obs_date, value)``.

    Each signal keeps its own calendar: inputs on their own dates, HY-BBB on
    credit dates (NULL unless both), rates and their spread on rate dates.
    ``include_repo`` is a bool or a boolean column (per-entity settings). The
    unpivot is an ``inline`` generator, which keeps the entity partitioning.
    With ``with_sources`` (see ``with_rates_filled``) rows also carry ``src``,
    the oldest date a carried rate value comes from (NULL for other signals).
    """
    repo_on = include_repo if isinstance(include_repo, Column) else F.lit(bool(include_repo))
    rows = [
        (HY_OAS, F.col(HY_OAS), F.col(HY_OAS).isNotNull()),
        (BBB_OAS, F.col(BBB_OAS), F.col(BBB_OAS).isNotNull()),
        (HY_MINUS_BBB, F.col(HY_OAS) - F.col(BBB_OAS), has_credit()),
        (SOFR, F.col("sofr_ff"), has_rate()),
        (EFFR, F.col("effr_ff"), has_rate()),
        (SPREAD_BPS, F.col("spread_bps"), has_rate()),
        (RRP_TOTAL, F.col(RRP_TOTAL), F.col(RRP_TOTAL).isNotNull()),
        (REPO_TOTAL, F.col(REPO_TOTAL), F.col(REPO_TOTAL).isNotNull() & F.coalesce(repo_on, F.lit(False))),
    ]
    def src(name):
        if not with_sources:
            return []
        col = {
            SOFR: F.col("sofr_src"),
            EFFR: F.col("effr_src"),
            SPREAD_BPS: F.least(F.col("sofr_src"), F.col("effr_src")),
        }.get(name, F.lit(None).cast("date"))
        return [col.alias("src")]

    structs = F.array(
        *[
            F.struct(
                F.lit(name).alias("signal"), value.cast("double").alias("value"), present.alias("present"), *src(name)
            )
            for name, value, present in rows
        ]
    )
    return (
        filled.select(*keys, "obs_date", F.inline(structs))
        .where(F.col("present"))
        .drop("present")
    )


def reindex_to_base(zlong: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Reverse-repo and repo z-scores on the high-yield calendar, gaps as 0."""
    sig = F.col("signal")
    return (
        zlong.where(sig.isin(HY_OAS, RRP_TOTAL, REPO_TOTAL))
        .groupBy(*keys, "obs_date")
        .agg(
            F.max((sig == HY_OAS).cast("int")).alias("_hy"),
            F.max(F.when(sig == RRP_TOTAL, F.col("z"))).alias("rrp_z"),
            F.max(F.when(sig == REPO_TOTAL, F.col("z"))).alias("repo_z"),
        )
        .where(F.col("_hy") == 1)
        .select(
            *keys,
            "obs_date",
            F.coalesce("rrp_z", F.lit(0.0)).alias("rrp_z"),
            F.coalesce("repo_z", F.lit(0.0)).alias("repo_z"),
        )
    )
