"""Writers for the job outputs.

Outputs are Parquet tables partitioned by the run date. A rerun replaces exactly
the partitions of the dates that it names, also where it has no rows any more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the partitions present in ``df`` and leave the others alone."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_run(df: DataFrame, path: str, as_of: dt.date, column: str = "as_of") -> None:
    """Write one run's rows under ``as_of=<date>``, replacing an earlier run of that date.

    A run without rows leaves an empty partition, whose files still tell the schema.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={as_of.isoformat()}")


def write_runs(df: DataFrame, path: str, run_dates: Iterable[dt.date], column: str = "as_of") -> None:
    """Write rows of several runs by their date in ``column``, and empty the partitions of runs without any."""
    df = df.persist()
    try:
        filled = {r[column] for r in df.select(column).distinct().collect()}
        if filled:
            write_partitions(df, path, [column])
        for day in sorted(set(run_dates) - filled):
            write_run(df.drop(column).limit(0), path, day, column)
    finally:
        df.unpersist()
