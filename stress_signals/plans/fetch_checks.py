"""What was fetched against what is there: values that disagree, and dates to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, MonitorSettings
from stress_signals.plans.monitor import clean_in_lookback
from stress_signals.session import materialize

SERIES_KEY = ("entity_id", "series_id")
#: Values that differ by no more than this are equal.
TOLERANCE = 1e-6


def matched_values(fetched: DataFrame, obs: DataFrame, catalog: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every date of either side with ``fetched``, ``logged`` and ``equal``, for series that the catalog requests."""
    asked = catalog.where("enabled").select("series_id").distinct()
    logged = clean_in_lookback(obs, settings).join(asked, "series_id", "left_semi").withColumnRenamed("value", "logged")
    both = fetched.withColumnRenamed("value", "fetched").join(logged, [*SERIES_KEY, "obs_date"], "full")
    return both.withColumn("equal", F.coalesce(F.abs(F.col("fetched") - F.col("logged")) <= TOLERANCE, F.lit(False)))


def disagreements(matched: DataFrame) -> DataFrame:
    """The dates whose values differ or lie on one side only."""
    return matched.where(~F.col("equal")).drop("equal")


def reconcile_fetched_series(matched: DataFrame) -> DataFrame:
    """Per entity and series: on how many dates fetched and logged values agree, differ or stand alone."""
    fetched, logged = F.col("fetched"), F.col("logged")
    apart = F.abs(fetched - logged)
    return matched.groupBy(*SERIES_KEY).agg(
        F.count_if("equal").alias("n_equal"),
        F.count_if(apart.isNotNull() & ~F.col("equal")).alias("n_different"),
        F.count_if(logged.isNull()).alias("n_only_fetched"),
        F.count_if(fetched.isNull()).alias("n_only_logged"),
        F.max(apart).alias("max_difference"),
        F.max(F.when(~F.col("equal"), F.col("obs_date"))).alias("last_issue_date"),
    )


def refetch_plan(series: DataFrame, responses: DataFrame) -> DataFrame:
    """Date ranges that each entity lacks of each series, where others have them.

    A date is expected of a series if at least half of the entities that have any
    of the series have a value on it, so shared holidays and weekends are not. A
    range covers missing dates that follow one another among the expected ones.
    The calendar has a row per series and day of the lookback; only it is numbered
    in one piece for each series.
    """
    series = materialize(series.select(*SERIES_KEY, "obs_date"))
    holders = series.groupBy("series_id").agg(F.count_distinct("entity_id").alias("holders"))
    per_date = series.groupBy("series_id", "obs_date").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("series_id").orderBy("obs_date"))
    calendar = per_date.join(holders, "series_id").where(2 * F.col("n") >= F.col("holders")).select("series_id", "obs_date", place.alias("place"))

    # As many names as the catalog has series.
    names = [r["series_id"] for r in holders.select("series_id").collect()]
    entities = responses.select("entity_id").distinct()
    asked = entities.select("entity_id", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("series_id"))
    missing = asked.join(calendar, "series_id").join(series, [*SERIES_KEY, "obs_date"], "left_anti")
    run = F.col("place") - F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("place"))
    ranges = missing.withColumn("_run", run).groupBy(*SERIES_KEY, "_run")
    return ranges.agg(F.min("obs_date").alias("from_date"), F.max("obs_date").alias("to_date"), F.count("*").alias("n_dates")).drop("_run")
