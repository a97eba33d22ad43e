"""Running totals over groups of any size, without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition holds on average.
SLICE_ROWS = 4_000


def running_totals(df: DataFrame, group: str, value: Column, order: list[str], slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``before``: the total of ``value`` over the rows of the same group that come earlier.

    Rows of a group are ordered by a hash of the ``order`` columns, then by these
    columns. The hash is even, so equal ranges of it are slices of even size: each
    slice is summed, the slice sums are added up, and only rows of one slice are
    sorted together. Null is a group of its own. ``df`` is read several times and
    should be stored or cheap.
    """
    keyed = df.select("*", value.cast("bigint").alias("_value"), F.xxhash64(*order).alias("_key"))
    counts = keyed.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / slice_rows).alias("_slices"))
    place = F.shiftrightunsigned("_key", 11) / F.lit(float(1 << 53))
    sliced = keyed.join(counts, F.col(group).eqNullSafe(F.col("_group"))).withColumn("_slice", F.floor(place * F.col("_slices")))
    sums = sliced.groupBy("_group", "_slice").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("_group").alias("_g"), F.col("_slice").alias("_s"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_slice").orderBy(F.shiftrightunsigned("_key", 0), *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s")))
        .select(*df.columns, (F.col("_start") + F.col("_within")).alias("before"))
    )
