"""Persisted outputs of the queries: alert tables, backfills, landed responses and
the observations table.

Tables are Parquet, partitioned by run date where there is one. Every writer is
idempotent: rerunning with the same input leaves the stored result unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.operators.observations import OBS_KEY, _revision_order
from stress_signals.plans.storage import write_partitions, write_run, write_runs
from stress_signals.sources.responses import judged_responses

log = logging.getLogger(__name__)


def write_alerts(alerts: DataFrame, path: str, as_of: dt.date) -> None:
    """The alerts of one run under ``as_of=<date>``; a rerun replaces that partition."""
    write_run(alerts, path, as_of)


def write_backfill(alerts: DataFrame, path: str, run_dates: Iterable[dt.date]) -> None:
    """Backfill alerts (with an ``as_of`` column), one partition per run date.

    Rerunning some dates replaces only their partitions, also those of dates
    that have no alerts any more.
    """
    write_runs(alerts, path, run_dates)


def ingest_responses(responses: DataFrame, accepted_path: str, quarantine_path: str) -> dict:
    """Split landed responses into accepted and quarantined tables and log the counts.

    Both tables are partitioned by the fetch date. A rerun replaces all dates of
    its input in both, also where a date has no rows of one kind any more.
    Returns the row count per status.
    """
    full = judged_responses(responses).withColumn("fetch_date", F.to_date("fetched_at")).persist()
    try:
        dates = [r["fetch_date"] for r in full.where("fetch_date IS NOT NULL").select("fetch_date").distinct().collect()]
        write_runs(full.where(F.col("status") == "ok").drop("status", "reason"), accepted_path, dates, "fetch_date")
        write_runs(full.where(F.col("status") != "ok"), quarantine_path, dates, "fetch_date")
        counts = {r["status"]: r["n"] for r in full.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        full.unpersist()
    log.info("landed responses by status: %s", counts)
    return counts


_VERSION = re.compile(r"version=(\d+)$")
_MANIFEST = "month string, folder string"
_STORED = "entity_id bigint, series_id string, obs_date date, value double, ingested_at timestamp, ok int"


def _versions(spark: SparkSession, root: str) -> list:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _months(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """The folder of each month's rows in one version of the table, by default the newest. Empty without a table."""
    versions = _versions(spark, f"{root}/manifest")
    if version is None and not versions:
        return {}
    if version is not None and version not in versions:
        raise FileNotFoundError(f"no version {version} of the observations table under {root}")
    listed = spark.read.schema(_MANIFEST).json(f"{root}/manifest/version={version or versions[-1]:06d}")
    return {r["month"]: r["folder"] for r in listed.collect()}


def _stored(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    return spark.read.schema(_STORED).parquet(*(f"{root}/{folder}" for folder in sorted(folders)))


def observations_table(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None, version: int | None = None
) -> DataFrame:
    """The clean series of a persistent observations table, both dates included.

    Only the months between the dates are read. Earlier versions stay readable.
    """
    months = _months(spark, root, version)
    if not months:
        raise FileNotFoundError(f"no observations table under {root}")
    first, last = (start or dt.date.min).isoformat()[:7], (end or dt.date.max).isoformat()[:7]
    wanted = [folder for month, folder in months.items() if first <= month <= last]
    stored = _stored(spark, root, wanted) if wanted else spark.createDataFrame([], _STORED)
    for bound, inside in ((start, F.col("obs_date") >= F.lit(start)), (end, F.col("obs_date") <= F.lit(end))):
        stored = stored.where(inside) if bound else stored
    return stored.where(F.col("ok") == 1).select(*OBS_KEY, "value", "ingested_at")


def upsert_observations(spark: SparkSession, deliveries: DataFrame, root: str) -> int:
    """Merge new deliveries into the observations table keyed by entity, series, date.

    The table keeps, per key, the winning delivery so far -- withdrawals
    included, as tombstones -- so later merges decide exactly as a merge of the
    whole log would. Rows lie in a folder per month, and only months with new
    deliveries are read and written anew, next to the old ones. A manifest then
    names the folder of every month; readers follow the newest complete one, so a
    failed write never damages the table and rerunning the same input gives the
    same content. Writers take turns: one that finds its version taken fails.
    Returns the version number, which stays as it is where nothing was delivered.
    """
    versions = _versions(spark, f"{root}/manifest")
    known = _months(spark, root)
    month = F.date_format("obs_date", "yyyy-MM")
    deliveries = deliveries.where(F.col("obs_date").isNotNull())
    touched = [r["month"] for r in deliveries.select(month.alias("month")).distinct().collect()]
    if not touched:
        return versions[-1] if versions else 0

    incoming = deliveries.select(*OBS_KEY, _revision_order(F.col("value"), F.col("ingested_at")).alias("w"))
    if before := [known[m] for m in touched if m in known]:
        stored = _stored(spark, root, before).select(*OBS_KEY, F.struct("ingested_at", "ok", "value").alias("w"))
        incoming = incoming.unionByName(stored)
    merged = incoming.groupBy(*OBS_KEY).agg(F.max("w").alias("w")).select(*OBS_KEY, "w.value", "w.ingested_at", "w.ok", month.alias("month"))
    folder = f"data/{uuid.uuid4().hex}"
    write_partitions(merged, f"{root}/{folder}", ["month"])

    version = versions[-1] + 1 if versions else 1
    months = known | {m: f"{folder}/month={m}" for m in touched}
    manifest = spark.createDataFrame(sorted(months.items()), _MANIFEST).coalesce(1)
    manifest.write.mode("errorifexists").json(f"{root}/manifest/version={version:06d}")
    return version
