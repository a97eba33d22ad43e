"""Alert levels drawn from each entity's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import BBB_OAS, HY_MINUS_BBB, HY_OAS, LEVEL_SETTINGS, REPO_TOTAL, RRP_TOTAL, SPREAD_BPS
from stress_signals.sources.tables import SETTINGS_SCHEMA

#: The numbers that each level is drawn from: signals, and whether their z-scores count instead of their values.
SOURCES = {
    "hy_level": ((HY_OAS,), False),
    "bbb_level": ((BBB_OAS,), False),
    "z_level": ((HY_OAS, BBB_OAS, HY_MINUS_BBB), True),
    "spread_bps_level": ((SPREAD_BPS,), False),
    "rrp_z_level": ((RRP_TOTAL,), True),
    "repo_z_level": ((REPO_TOTAL,), True),
}


def calibrate_alert_levels(panel: DataFrame, share: float = 0.05) -> DataFrame:
    """Per entity, the smallest number of each kind that at most ``share`` of them reach; null if there is none.

    ``panel`` is the signal panel. Numbers have two decimals and are counted
    before they are ranked.
    """
    numbers = F.array(
        *[
            F.struct(F.lit(level).alias("level"), F.when(F.col("signal").isin(*signals), F.round("z" if scored else "value", 2)).alias("number"))
            for level, (signals, scored) in SOURCES.items()
        ]
    )
    counted = panel.select("entity_id", F.inline(numbers)).groupBy("entity_id", "level", "number").agg(F.count("number").alias("n"))
    kind = Window.partitionBy("entity_id", "level")
    reach = F.sum("n").over(kind.orderBy(F.col("number").desc_nulls_last()))
    rare = F.col("number").isNotNull() & (reach <= F.sum("n").over(kind) * share)
    ranked = counted.withColumn("_rare", F.when(rare, F.col("number")))
    levels = [F.min(F.when(F.col("level") == level, F.col("_rare"))).alias(level) for level in LEVEL_SETTINGS]
    return ranked.groupBy("entity_id").agg(*levels)


def as_settings(levels: DataFrame) -> DataFrame:
    """The levels as rows of the settings table, with the defaults for all else."""
    known = {**{c: F.col(c) for c in levels.columns}, "updated_at": F.localtimestamp()}
    return levels.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SETTINGS_SCHEMA])
