"""Alerts traced back to values and responses."""

from stress_signals import jobs
from stress_signals.plans.lineage import MADE_OF
from stress_signals.sources import tables


def test_every_alert_is_traced(spark, sf001):
    rows = jobs.alert_lineage(spark, sf001).collect()
    alerts = {(r.entity_id, r.rule_order): r.obs_date for r in jobs.daily_stress_monitor(spark, sf001).collect()}
    traced = {}
    for r in rows:
        traced.setdefault((r.entity_id, r.rule_order), set()).add(r.series_id)
        day = alerts[r.entity_id, r.rule_order]
        assert r.value_date <= day if r.series_id in ("sofr", "effr") else r.value_date == day
    assert set(traced) == set(alerts) and len(rows) == sum(map(len, traced.values()))
    expected = {1: "hy_oas", 2: "hy_oas", 3: "bbb_oas", 4: "bbb_oas", 5: "hy_minus_bbb", 6: "sofr_effr_spread_bps", 7: "sofr_effr_spread_bps", 8: "rrp_total"}
    assert all(series == set(MADE_OF[expected[rule]]) for (_, rule), series in traced.items() if rule in expected)
    sources = {r.response_id: (r.entity_id, r.source_rank, r.fetched_at, r.http_status) for r in tables.responses(spark, sf001).collect()}
    assert all(sources[r.response_id] == (r.entity_id, r.source_rank, r.fetched_at, 200) for r in rows)
