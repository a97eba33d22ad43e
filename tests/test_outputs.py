"""Persisted outputs: reruns replace their own partitions, upserts are idempotent."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stress_signals.plans import daily, outputs
from stress_signals.operators.observations import current_observations
from stress_signals.sources import tables
from tests.compare import assert_same
from tests.helpers import LANDED, obs_df, responses_df


def test_daily_job_rerun_replaces_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="daily-out-")
    args = (
        tables.responses(spark, sf0001),
        tables.catalog(spark, sf0001),
        tables.entities(spark, sf0001),
        tables.subscriptions(spark, sf0001),
        out,
    )
    daily.run_daily_job(spark, *args)
    first = {n: spark.read.parquet(os.path.join(out, n)).count() for n in ("alerts", "digest", "outbox", "signals", "stress", "snapshot", "decoded_observations")}
    daily.run_daily_job(spark, *args)
    again = {n: spark.read.parquet(os.path.join(out, n)).count() for n in first}
    assert first == again
    assert first["digest"] == tables.entities(spark, sf0001).count()
    expected = daily.daily_stress_monitor(spark, args[0], args[1]).toPandas()
    stored = spark.read.parquet(os.path.join(out, "alerts")).drop("as_of")
    assert_same(stored, expected)


def test_runs_without_alerts_replace_earlier_ones(spark):
    out = tempfile.mkdtemp(prefix="runs-out-")
    d1, d2 = dt.date(2026, 12, 30), dt.date(2026, 12, 31)
    rows = spark.createDataFrame([(d1, 1), (d2, 2)], "as_of date, entity_id long")
    outputs.write_alerts(rows.drop("as_of").limit(0), out, d1)
    assert spark.read.parquet(out).count() == 0
    outputs.write_backfill(rows, out, [d1, d2])
    assert spark.read.parquet(out).count() == 2
    outputs.write_backfill(rows.where(F.col("as_of") == d2), out, [d1, d2])
    assert [r.entity_id for r in spark.read.parquet(out).collect()] == [2]
    outputs.write_alerts(rows.drop("as_of").limit(0), out, d2)
    assert spark.read.parquet(out).count() == 0


def test_repeated_response_ids_are_judged_alone(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    df = responses_df(spark, [{"response_id": 1, "body": "{}"}, {"response_id": 1, "body": "{}"}])
    assert outputs.ingest_responses(df, os.path.join(out, "ok"), os.path.join(out, "q")) == {"ok": 2}


def test_upsert_is_idempotent_and_keeps_withdrawals(spark):
    root = tempfile.mkdtemp(prefix="obs-table-")
    d = dt.date(2026, 12, 1)
    first = obs_df(spark, [(1, "hy_oas", d, 5.0, LANDED), (1, "bbb_oas", d, 2.0, LANDED)])
    outputs.upsert_observations(spark, first, root)
    outputs.upsert_observations(spark, first, root)
    assert outputs.observations_table(spark, root).count() == 2
    # a later withdrawal removes the date; an older revision arriving afterwards does not bring it back
    withdraw = obs_df(spark, [(1, "hy_oas", d, None, LANDED + dt.timedelta(hours=2))])
    outputs.upsert_observations(spark, withdraw, root)
    older = obs_df(spark, [(1, "hy_oas", d, 9.0, LANDED + dt.timedelta(hours=1))])
    outputs.upsert_observations(spark, older, root)
    rows = outputs.observations_table(spark, root).collect()
    assert [(r.series_id, r.value) for r in rows] == [("bbb_oas", 2.0)]


def test_upsert_matches_merge_of_whole_log(spark, sf0001):
    obs = tables.observations(spark, sf0001)
    root = tempfile.mkdtemp(prefix="obs-table-")
    a = obs.where(F.col("ingested_at") < F.lit(dt.datetime(2026, 1, 1)))
    b = obs.where(F.col("ingested_at") >= F.lit(dt.datetime(2026, 1, 1)))
    outputs.upsert_observations(spark, b, root)
    outputs.upsert_observations(spark, a, root)
    assert_same(outputs.observations_table(spark, root), current_observations(obs).toPandas())


def test_ingest_counts(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = outputs.ingest_responses(tables.responses(spark, sf0001), os.path.join(out, "ok"), os.path.join(out, "q"))
    total = tables.responses(spark, sf0001).count()
    assert sum(counts.values()) == total
    assert spark.read.parquet(os.path.join(out, "ok")).count() == counts.get("ok", 0)


def test_upsert_of_one_day_leaves_other_months_alone(spark):
    root = tempfile.mkdtemp(prefix="obs-months-")
    nov, dec = dt.date(2026, 11, 30), dt.date(2026, 12, 1)
    both = obs_df(spark, [(1, "hy_oas", nov, 4.0, LANDED), (1, "hy_oas", dec, 5.0, LANDED)])
    assert outputs.upsert_observations(spark, both, root) == 1

    def files(**kwargs):
        return set(outputs.observations_table(spark, root, **kwargs).inputFiles())

    november = files(end=nov)
    revised = obs_df(spark, [(1, "hy_oas", dec, 6.0, LANDED + dt.timedelta(hours=1))])
    assert outputs.upsert_observations(spark, revised, root) == 2
    assert files(end=nov) == november < files()
    values = {r.obs_date: r.value for r in outputs.observations_table(spark, root).collect()}
    assert values == {nov: 4.0, dec: 6.0}
    assert [r.value for r in outputs.observations_table(spark, root, start=dec, version=1).collect()] == [5.0]
    assert outputs.observations_table(spark, root, start=dt.date(2027, 1, 1)).count() == 0
    assert outputs.upsert_observations(spark, both.limit(0), root) == 2


def test_quarantine_of_a_date_is_emptied_when_nothing_is_rejected(spark):
    out = tempfile.mkdtemp(prefix="ingest-again-")
    ok, rejected = os.path.join(out, "ok"), os.path.join(out, "rejected")
    cut_off = responses_df(spark, [{"body": "{}"}, {"body": '{"a": '}])  # made up: a body that broke off
    outputs.ingest_responses(cut_off, ok, rejected)
    assert spark.read.parquet(rejected).count() == 1
    outputs.ingest_responses(responses_df(spark, [{"body": "{}"}, {"body": "{}"}]), ok, rejected)
    assert (spark.read.parquet(ok).count(), spark.read.parquet(rejected).count()) == (2, 0)
