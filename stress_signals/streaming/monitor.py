"""Streaming monitors over landed files.

* ``incremental_monitor``: alerts re-evaluated as observations arrive; the
  final alerts equal the batch run on everything seen.
* ``stream_decode_responses``: decisive responses decoded into observation rows
  as fetches land.
* ``stream_fetch_health``: fetch outcome counts per request and day.

Each batch evaluates again only the entities, or the calendar days of fetches,
that it touches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, MonitorSettings
from stress_signals.operators.observations import latest_deliveries
from stress_signals.plans import monitor
from stress_signals.plans.storage import write_partitions
from stress_signals.session import checkpoint_root
from stress_signals.sources import decoders, responses as resp
from stress_signals.sources.tables import OBSERVATIONS_SCHEMA, RESPONSES_SCHEMA
from stress_signals.streaming.touched import file_stream, run_to_end, run_touched_stream


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint, log and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def current(self) -> str:
        return f"{self.root}/current"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        """A new folder for one job under the session's checkpoint folder."""
        return cls(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")


def entity_bucket(n_buckets: int):
    return F.pmod(F.xxhash64("entity_id"), F.lit(n_buckets)).cast("int")


def incremental_monitor(
    spark: SparkSession,
    observations_path: str,
    paths: StreamPaths,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    n_buckets: int = 64,
    max_files_per_trigger=None,
) -> DataFrame:
    """Run the alert stream to the end of its input and return the current alerts.

    The log keeps the winning deliveries of each batch, in hash buckets of the
    entities. A batch evaluates only the entities that it touches. Its output
    holds one ``status`` row for each of them (with its number of alerts, also 0)
    and one ``alert`` row per fired rule; a batch that runs again replaces both.
    """
    stream = file_stream(spark, observations_path, OBSERVATIONS_SCHEMA, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landed = latest_deliveries(batch).withColumns(
            {"bucket": entity_bucket(n_buckets), "batch_id": F.lit(batch_id).cast("bigint")}
        )
        write_partitions(landed, paths.log, ["bucket", "batch_id"])
        log = batch.sparkSession.read.schema(landed.schema).parquet(paths.log)
        new = log.where(F.col("batch_id") == batch_id)
        entities = new.select("entity_id").distinct()
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        history = log.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
        evaluated_alerts(history, entities, settings).write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")

    run_to_end(stream, on_batch, paths.checkpoint)
    current_alerts(spark, paths).write.mode("overwrite").parquet(paths.current)
    return spark.read.parquet(paths.current)


def evaluated_alerts(history: DataFrame, entities: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Alert and status rows of ``entities``, from a log that may hold others too."""
    alerts = monitor.stress_alerts(history.join(entities, "entity_id", "left_semi"), settings)
    known = alerts.withColumn("kind", F.lit("alert")).unionByName(
        entities.withColumn("kind", F.lit("status")), allowMissingColumns=True
    )
    n_alerts = F.count_if(F.col("kind") == "alert").over(Window.partitionBy("entity_id"))
    return known.withColumn("n_alerts", F.when(F.col("kind") == "status", n_alerts))


def current_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts of each entity's last evaluation."""
    last = F.max("batch_id").over(Window.partitionBy("entity_id"))
    newest = spark.read.parquet(paths.output).withColumn("_last", last).where(F.col("batch_id") == F.col("_last"))
    return newest.where(F.col("kind") == "alert").select("entity_id", *monitor.ALERT_COLUMNS)


def stream_fetch_health(
    spark: SparkSession, responses_path: str, paths: StreamPaths, max_files_per_trigger=None
) -> DataFrame:
    """Fetch health kept current as responses land; returns the final table."""
    stream = file_stream(spark, responses_path, RESPONSES_SCHEMA, max_files_per_trigger).withColumn(
        "fetch_date", F.to_date("fetched_at")
    )

    def recompute(logged: DataFrame, dates: list) -> DataFrame:
        return resp.fetch_health(resp.select_response(logged.drop("fetch_date")))

    run_touched_stream(stream, paths.log, "fetch_date", recompute, paths.output, paths.checkpoint)
    return spark.read.parquet(paths.output).select(
        "request_id", "fetch_date", "n_fetches", "n_ok", "n_empty", "n_failed", "n_fallback", "n_retried"
    )


def stream_decode_responses(
    spark: SparkSession, responses_path: str, catalog: DataFrame, paths: StreamPaths, max_files_per_trigger=None
) -> DataFrame:
    """Decoded observation rows of every decisive response, kept current as
    responses land. Each recomputed day also writes one ``fetch`` status row
    per fetch and ``quarantine`` rows for chosen responses that failed to
    decode; the returned frame holds the ``value`` rows."""
    stream = file_stream(spark, responses_path, RESPONSES_SCHEMA, max_files_per_trigger).withColumn(
        "fetch_date", F.to_date("fetched_at")
    )
    cat = catalog.select("series_id", "request_id", "dataset", "key", "enabled")

    def recompute(logged: DataFrame, dates: list) -> DataFrame:
        raw = logged.drop("fetch_date")
        selected = resp.select_response(raw)
        rows, errors = decoders.decode_fetches(spark, raw, cat, selected)
        values = rows.withColumn("kind", F.lit("value"))
        fetches = selected.select(
            "entity_id", "fetch_date", F.lit("fetch").alias("kind"), "request_id", "status", "response_id"
        )
        chosen = raw.join(selected.where(F.col("status") == "ok").select("response_id"), "response_id", "left_semi")
        malformed = resp.ingest_landed_responses(chosen).where(F.col("status") == "malformed").select(
            "response_id", "entity_id", "request_id", "reason"
        )
        _, fred_rejects = decoders.fred_observations(chosen, with_rejects=True)
        fred_bad = fred_rejects.join(chosen.select("response_id", "request_id"), "response_id").select(
            "response_id", "entity_id", "request_id", "reason"
        )
        reasons = errors.unionByName(malformed).unionByName(fred_bad)
        bad = reasons.join(raw.select("response_id", F.to_date("fetched_at").alias("fetch_date")), "response_id").select(
            "entity_id", "fetch_date", F.lit("quarantine").alias("kind"), "request_id", "response_id", F.col("reason").alias("status")
        )
        return values.unionByName(fetches, allowMissingColumns=True).unionByName(bad, allowMissingColumns=True)

    run_touched_stream(stream, paths.log, "fetch_date", recompute, paths.output, paths.checkpoint)
    return (
        spark.read.parquet(paths.output)
        .where(F.col("kind") == "value")
        .select("entity_id", "series_id", "fetch_date", "obs_date", "value")
    )
