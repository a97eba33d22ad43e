"""Recompute-what-was-touched streaming, for results that depend on whole histories.

Rolling z-scores, revisions and fetch selection are not incremental: a late
row changes up to 60 later z-scores, and a late attempt can change which
response of a fetch is decisive. Streaming row windows are not supported
either. So each micro-batch (``foreachBatch``) does three idempotent steps:

1. append the batch to a log partitioned by (group, batch_id) -- rewriting
   that batch's own partitions, so a replayed batch overwrites itself;
2. find the groups the batch touched (a bounded list: hash buckets or dates);
3. recompute those groups from the log and overwrite their output partitions
   (dynamic partition overwrite), leaving untouched groups alone.

Every recomputed group writes at least one status row, so a group whose
results all disappeared (a cleared alert) still replaces its old partition.
The checkpoint lives under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stress_signals.plans.storage import write_partitions


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger=None) -> DataFrame:
    """A file stream over a table path: a folder of Parquet files, or one Parquet file
    (streamed through its folder with a file-name filter)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_touched_stream(
    stream: DataFrame,
    log_path: str,
    group_col: str,
    recompute: Callable[[DataFrame, list], DataFrame],
    out_path: str,
    checkpoint: str,
) -> None:
    """Drive ``stream`` to the end of its input (``availableNow``) with the
    log / touched / recompute steps; returns when the input is consumed.

    ``stream`` must carry ``group_col``. ``recompute(log_rows, groups)`` gets
    the logged rows of the touched groups and returns the new output rows of
    those groups, which must include ``group_col``.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_partitions(rows, log_path, [group_col, "batch_id"])
        groups = [r[0] for r in batch.select(group_col).distinct().collect()]
        if not groups:
            return
        logged = spark.read.parquet(log_path).where(F.col(group_col).isin(groups)).drop("batch_id")
        write_partitions(recompute(logged, groups), out_path, [group_col])

    run_to_end(stream, on_batch, checkpoint)


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand what has landed since the last run to ``on_batch``, batch by batch."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
