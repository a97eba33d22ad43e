"""Places of rows in a total order, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.session import materialize


def ordered_places(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` sorted over all partitions and stored, with ``place``, which rises in that order.

    The upper bits of a place are those of its partition, so places have gaps.
    """
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(spread.withColumn("place", F.monotonically_increasing_id()))


def ranked(df: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``rank``, from 0 within each ``group`` by ``order``, and ``size``, the group's number of rows.

    Null is a group of its own. Each partition of the sorted rows is counted by
    group; the counts before it give every row its rank. A group of any size is
    spread over as many tasks as its rows need.
    """
    placed = ordered_places(df, F.col(group).asc_nulls_first(), *order).withColumn("_part", F.shiftright("place", 33))
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_p")).agg(F.min("place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_group", "_p", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p"))
    return placed.join(starts, same).select(*df.columns, (F.col("place") + F.col("_shift")).alias("rank"), "size")
