"""Approximate desk views stay within their stated error of the exact answer."""

import bisect

from pyspark.sql import functions as F

from stress_signals import jobs


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    approx = {r.obs_date: r for r in jobs.stress_score_quantiles(spark, sf001).collect()}
    scores = {}
    for r in jobs.stress_panel(spark, sf001).select("obs_date", "stress_score").collect():
        scores.setdefault(r.obs_date, []).append(r.stress_score)
    assert set(approx) == set(scores)
    for d, vals in scores.items():
        vals.sort()
        n = len(vals)
        assert approx[d].n_entities == n
        for q, got in ((0.25, approx[d].q25), (0.5, approx[d].q50), (0.75, approx[d].q75), (0.95, approx[d].q95)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            lo, hi = bisect.bisect_left(vals, got) + 1, bisect.bisect_right(vals, got)
            tol = max(1, 0.01 * n)
            assert lo - tol <= exact_rank <= hi + tol


def test_alerting_entities_within_five_percent(spark, sf001):
    approx = {r.rule_order: r for r in jobs.approx_alerting_entities(spark, sf001).collect()}
    exact = {
        r.rule_order: r
        for r in jobs.monitor_backfill(spark, sf001)
        .groupBy("rule_order")
        .agg(F.countDistinct("entity_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert set(approx) == set(exact)
    for k, r in approx.items():
        assert abs(r.n_entities - exact[k].n) <= 0.05 * exact[k].n
        assert r.n_alert_rows == exact[k].rows


def test_outbox_sends_once_per_entity_and_recipient(spark, sf001):
    out = jobs.alert_outbox(spark, sf001)
    assert out.count() == out.select("entity_id", "recipient").distinct().count()
