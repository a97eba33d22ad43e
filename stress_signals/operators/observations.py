"""Operators over the observation log and the clean series derived from it.

The log (``series_observations``) is append-only: a value may be delivered many
times, revised later, or withdrawn by a null/NaN delivery. The *clean series*
holds one current value per entity, series and date.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import INPUT_SERIES
from stress_signals.functions.scalar import is_valid_number

OBS_KEY = ("entity_id", "series_id", "obs_date")


def _revision_order(value: Column, ingested_at: Column) -> Column:
    """Ordering of deliveries of one key: later delivery first, then a valid value
    over null/NaN, then the greater value."""
    ok = is_valid_number(value)
    return F.struct(
        ingested_at.alias("ingested_at"),
        ok.cast("int").alias("ok"),
        F.when(ok, value).alias("value"),
    )


def latest_deliveries(obs: DataFrame, series: Sequence[str] = INPUT_SERIES) -> DataFrame:
    """The winning delivery of each key, withdrawals (null) included.

    Merging the winners of several parts of a log gives those of the whole log.
    """
    win = (
        obs.where(F.col("series_id").isin(list(series)))
        .groupBy(*OBS_KEY)
        .agg(F.max(_revision_order(F.col("value"), F.col("ingested_at"))).alias("w"))
    )
    return win.select(*OBS_KEY, F.col("w.value").alias("value"), F.col("w.ingested_at").alias("ingested_at"))


def current_observations(obs: DataFrame, series: Sequence[str] = INPUT_SERIES) -> DataFrame:
    """One current value per entity, series and date: the newest delivery wins.

    Ties on ``ingested_at`` go to the greater value, with null and NaN lowest. A
    key whose winning delivery is null or NaN is dropped (a withdrawal). Only the
    exact names in ``series`` count. The grouping spreads a hot entity over the
    whole (entity, series, date) key space and combines repeated re-deliveries
    before the shuffle.
    """
    return latest_deliveries(obs, series).where(F.col("value").isNotNull())


def first_delivered(obs: DataFrame, series: Sequence[str] = INPUT_SERIES) -> DataFrame:
    """The view as first delivered: the earliest delivery of each key wins.

    Ties on ``ingested_at`` go to the smaller value with null and NaN lowest; keys
    whose first delivery is null or NaN are dropped.
    """
    win = (
        obs.where(F.col("series_id").isin(list(series)))
        .groupBy(*OBS_KEY)
        .agg(F.min(_revision_order(F.col("value"), F.col("ingested_at"))).alias("w"))
    )
    return win.where(F.col("w.ok") == 1).select(
        *OBS_KEY, F.col("w.value").alias("value"), F.col("w.ingested_at").alias("ingested_at")
    )


def known_before(obs: DataFrame, run_date: dt.date) -> DataFrame:
    """Deliveries already landed when a run on ``run_date`` happened (before the
    following midnight)."""
    cutoff = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
    return obs.where(F.col("ingested_at") < F.lit(cutoff))


def normalize_series(obs: DataFrame) -> DataFrame:
    """Numeric dated rows: drop null and NaN values, keep repeats, tidy the series name."""
    return obs.where(is_valid_number(F.col("value"))).select(
        "entity_id",
        F.lower(F.trim(F.col("series_id"))).alias("series_id"),
        "obs_date",
        "value",
        "ingested_at",
    )


def lookback_filter(df: DataFrame, as_of, lookback_days) -> DataFrame:
    """Rows with ``as_of - lookback_days <= obs_date <= as_of``.

    ``as_of`` and ``lookback_days`` may be Python values or columns (per-run or
    per-entity settings).
    """
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of)
    days_c = lookback_days if isinstance(lookback_days, Column) else F.lit(lookback_days)
    return df.where(
        (F.col("obs_date") >= F.date_sub(as_of_c, days_c)) & (F.col("obs_date") <= as_of_c)
    )


def trailing_days(df: DataFrame, days: int = 90, keys: Sequence[str] = ("entity_id", "series_id")) -> DataFrame:
    """Rows within ``days`` calendar days of their own series' latest date."""
    w = Window.partitionBy(*keys)
    return (
        df.withColumn("_last", F.max("obs_date").over(w))
        .where(F.col("obs_date") >= F.date_sub(F.col("_last"), days))
        .drop("_last")
    )


def latest_valid(clean: DataFrame, keys: Sequence[str] = ("entity_id", "series_id")) -> DataFrame:
    """Value on the greatest date of each series (no age limit)."""
    return clean.groupBy(*keys).agg(F.max_by("value", "obs_date").alias("value"))


def latest_date(clean: DataFrame, as_of: dt.date, keys: Sequence[str] = ("entity_id", "series_id")) -> DataFrame:
    """Greatest date of each series and its age in days at ``as_of``."""
    return (
        clean.groupBy(*keys)
        .agg(F.max("obs_date").alias("obs_date"))
        .withColumn("days_stale", F.datediff(F.lit(as_of), F.col("obs_date")))
    )


def last_n_rows(clean: DataFrame, n: int = 3, keys: Sequence[str] = ("entity_id", "series_id")) -> DataFrame:
    """The n most recent values of each series; rank 1 is the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col("obs_date").desc())
    return clean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def chronological_order(clean: DataFrame, keys: Sequence[str] = ("entity_id", "series_id")) -> DataFrame:
    """Each row's 1-based position within its series by ascending date."""
    w = Window.partitionBy(*keys).orderBy("obs_date")
    return clean.withColumn("seq", F.row_number().over(w))


def last_n_above(clean: DataFrame, n: int, threshold: float, keys: Sequence[str] = ("entity_id", "series_id")) -> DataFrame:
    """Whether the n latest values of each series all reach ``threshold``.

    Gaps in dates do not break the run; fewer than n values gives false.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("obs_date").desc())
    ranked = clean.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        F.min(F.when(F.col("_rn") <= n, F.col("value"))).alias("_min"),
    ).select(
        *keys,
        "n_values",
        ((F.col("n_values") >= n) & (F.col("_min") >= F.lit(float(threshold)))).alias("result"),
    )


def series_coverage(obs: DataFrame, late_days: int = 3, series: Sequence[str] = INPUT_SERIES) -> DataFrame:
    """Data-quality report per entity and series of the raw log.

    Counts rows, exact repeats, keys revised to another valid value, bad
    (null/NaN) values and late deliveries, plus the first and last date of the
    clean series. Aggregation runs in three levels (row, date key, series), each
    combining map-side, so a hot entity's re-deliveries collapse before they
    cross the network.
    """
    valid = is_valid_number(F.col("value"))
    late = F.col("ingested_at") > (F.col("obs_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {late_days} DAYS"))
    rows = obs.groupBy("entity_id", "series_id", "obs_date", "value", "ingested_at").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    keys = rows.groupBy("entity_id", "series_id", "obs_date").agg(
        F.sum("cnt").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(~valid, F.col("cnt")).otherwise(0)).alias("n_bad"),
        F.sum(F.when(late, F.col("cnt")).otherwise(0)).alias("n_late"),
        F.count_distinct(F.when(valid, F.col("value"))).alias("n_values"),
        F.max(_revision_order(F.col("value"), F.col("ingested_at"))).alias("w"),
    )
    in_clean = (F.col("w.ok") == 1) & F.col("series_id").isin(list(series))
    return keys.groupBy("entity_id", "series_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).cast("bigint").alias("n_exact_repeats"),
        F.count(F.when(F.col("n_values") > 1, F.lit(1))).cast("bigint").alias("n_revised_keys"),
        F.sum("n_bad").cast("bigint").alias("n_bad"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.min(F.when(in_clean, F.col("obs_date"))).alias("first_date"),
        F.max(F.when(in_clean, F.col("obs_date"))).alias("last_date"),
    )
