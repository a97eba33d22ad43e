"""Streams equal the batch results, across several batches and a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from stress_signals.plans import monitor
from stress_signals.sources import responses as resp, tables
from stress_signals.streaming import monitor as streams
from tests.compare import assert_same
from tests.helpers import LANDED, obs_df, series_rows


def split_by_time(df, column, folder, parts=3):
    """Write ``df`` as ``parts`` Parquet files in time order (one folder per part)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def stage(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(target, f"{os.path.basename(p)}-{f}"))


def test_incremental_monitor_equals_batch(spark, sf0001):
    obs = tables.observations(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = split_by_time(obs, "ingested_at", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    paths = streams.StreamPaths(os.path.join(work, "job"))
    stage(parts[:2], landing)
    streams.incremental_monitor(spark, landing, paths, max_files_per_trigger=1, n_buckets=4)
    stage(parts[2:], landing)
    final = streams.incremental_monitor(spark, landing, paths, max_files_per_trigger=1, n_buckets=4)
    expected = monitor.stress_alerts(obs).toPandas()
    assert_same(final, expected)
    assert len(expected) > 0


def test_batches_evaluate_only_touched_entities(spark):
    """Entity 1 calms down in the second batch, entity 2 isn't in it, and the third has no row."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    paths = streams.StreamPaths(os.path.join(work, "job"))
    batches = [
        series_rows(1, "hy_oas", [7.0] * 3) + series_rows(2, "hy_oas", [8.0] * 3),
        series_rows(1, "hy_oas", [None, 3.0], start=2, ingested=LANDED + dt.timedelta(hours=1)),
        [],
    ]
    fired = []
    for i, rows in enumerate(batches):
        obs_df(spark, rows).coalesce(1).write.parquet(os.path.join(work, f"batch{i}"))
        stage([os.path.join(work, f"batch{i}")], os.path.join(work, "landing"))
        alerts = streams.incremental_monitor(spark, os.path.join(work, "landing"), paths, n_buckets=1)
        fired.append(sorted((r.entity_id, r.value) for r in alerts.where("rule_order = 1").collect()))
    assert fired == [[(1, 7.0), (2, 8.0)], [(2, 8.0)], [(2, 8.0)]]
    status = spark.read.parquet(paths.output).where("kind = 'status'")
    assert sorted((r.batch_id, r.entity_id, r.n_alerts > 0) for r in status.collect()) == [(0, 1, True), (0, 2, True), (1, 1, False)]


def test_stream_fetch_health_equals_batch(spark, sf0001):
    r = tables.responses(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = split_by_time(r, "response_id", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    paths = streams.StreamPaths(os.path.join(work, "job"))
    stage(parts[:1], landing)
    streams.stream_fetch_health(spark, landing, paths, max_files_per_trigger=1)
    stage(parts[1:], landing)
    final = streams.stream_fetch_health(spark, landing, paths, max_files_per_trigger=1)
    assert_same(final, resp.fetch_health(resp.select_response(r)).toPandas())


def test_stream_decode_equals_batch(spark, sf0001):
    from stress_signals.sources import decoders

    r = tables.responses(spark, sf0001)
    cat = tables.catalog(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = split_by_time(r, "response_id", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    paths = streams.StreamPaths(os.path.join(work, "job"))
    stage(parts[:2], landing)
    streams.stream_decode_responses(spark, landing, cat, paths, max_files_per_trigger=1)
    stage(parts[2:], landing)
    final = streams.stream_decode_responses(spark, landing, cat, paths, max_files_per_trigger=1)
    expected, _ = decoders.decode_fetches(spark, r, cat, resp.select_response(r))
    assert_same(final, expected.toPandas())
