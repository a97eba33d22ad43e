"""The observation log as versions of values, each with the time in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import INPUT_SERIES
from stress_signals.operators.observations import OBS_KEY, _revision_order


def observation_versions(obs: DataFrame) -> DataFrame:
    """One row per key and version: ``valid_from``, ``valid_to`` (null if it still holds) and ``value``.

    Deliveries of equal values that follow one another are one version. A null or
    NaN delivery ends the version before it and gives no row. Repeated deliveries
    collapse before the shuffle, so an entity that is delivered again and again
    costs no more than its distinct deliveries.
    """
    deliveries = (
        obs.where(F.col("series_id").isin(*INPUT_SERIES))
        .groupBy(*OBS_KEY, "ingested_at")
        .agg(F.max(_revision_order(F.col("value"), F.col("ingested_at"))).alias("w"))
        .select(*OBS_KEY, "ingested_at", F.when(F.col("w.ok") == 1, F.col("w.value")).alias("value"))
    )
    history = Window.partitionBy(*OBS_KEY).orderBy("ingested_at")
    changed = deliveries.withColumn("_same", F.lag("value").over(history).eqNullSafe(F.col("value"))).where(~F.col("_same"))
    return (
        changed.withColumn("valid_to", F.lead("ingested_at").over(history))
        .where(F.col("value").isNotNull())
        .select(*OBS_KEY, F.col("ingested_at").alias("valid_from"), "valid_to", "value")
    )


def observations_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The clean series as it stood at ``time``."""
    at = F.lit(time).cast("timestamp_ntz")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(held).select(*OBS_KEY, "value")
