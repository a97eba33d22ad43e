"""The ten alert rules.

Every rule tests the latest non-missing value ``x`` of one signal (no age
limit), compares with ``>=`` and stays silent without a value. Some rules
also fire on a run: at least n values and the n latest all at or above a level,
gaps in dates not breaking it. Levels come from settings: plain numbers for
one run, or per-entity columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.config import HY_MINUS_BBB, STRESS_PROB
from stress_signals.functions.scalar import classify_regime, fixed

KEYS = ("entity_id",)

Levels = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    order: int
    category: str
    name: str
    metric: str
    threshold: Callable[[Levels], Column]
    trigger: Callable[[Levels], Column]
    high: Optional[Callable[[Levels], Column]] = None
    run_n: Optional[int] = None
    run_level: Optional[Callable[[Levels], Column]] = None


def _lit(x: float) -> Callable[[Levels], Column]:
    return lambda lv: F.lit(float(x))


def _base(name: str, offset: float = 0.0) -> Callable[[Levels], Column]:
    return lambda lv: lv(name) + F.lit(float(offset))


RULES = (
    Rule(1, "credit", "High Yield OAS", "hy_oas", _base("hy_level"), _base("hy_level"), high=_base("hy_level", 1.5)),
    Rule(2, "credit", "High Yield OAS z-score", "hy_oas_z", _base("z_level"), _base("z_level", 0.75),
         high=_base("z_level", 0.75), run_n=3, run_level=_base("z_level")),
    Rule(3, "credit", "BBB OAS", "bbb_oas", _base("bbb_level"), _base("bbb_level")),
    Rule(4, "credit", "BBB OAS z-score", "bbb_oas_z", _base("z_level"), _base("z_level", 0.75),
         run_n=3, run_level=_base("z_level")),
    Rule(5, "credit", "HY vs BBB dispersion", "hy_minus_bbb_z", _base("z_level"), _base("z_level", 0.5),
         high=_base("z_level", 1.0), run_n=3, run_level=_base("z_level")),
    Rule(6, "liquidity", "SOFR-EFFR spread", "sofr_effr_spread_bps", _base("spread_bps_level"),
         _base("spread_bps_level"), high=lambda lv: F.greatest(lv("spread_bps_level") + F.lit(10.0), F.lit(20.0))),
    Rule(7, "liquidity", "SOFR-EFFR z-score", "sofr_effr_spread_bps_z", _lit(2.0), _lit(2.5),
         high=_lit(3.0), run_n=2, run_level=_lit(2.0)),
    Rule(8, "liquidity", "RRP total z-score", "rrp_total_z", _base("rrp_z_level"), _base("rrp_z_level", 0.5),
         run_n=3, run_level=_base("rrp_z_level")),
    Rule(9, "liquidity", "Repo total z-score", "repo_total_z", _base("repo_z_level"), _base("repo_z_level", 0.5),
         run_n=3, run_level=_base("repo_z_level")),
    Rule(10, "system", "Market Stress Regime", STRESS_PROB, _lit(0.6), _lit(0.6), high=_lit(0.85)),
)

RUN_LENGTH = max(r.run_n or 1 for r in RULES)
RULE_METRICS = tuple(dict.fromkeys([r.metric for r in RULES] + [HY_MINUS_BBB]))


def _message(rule: Rule, x: Column, t: Column, gap: Column) -> Column:
    """Alert text: the value tested and the rule's base level."""

    def f2(c: Column) -> Column:
        return fixed(c, 2)

    texts = {
        1: lambda: ["HY OAS at ", f2(x), "%, base level ", f2(t), "%"],
        2: lambda: ["HY OAS z-score at ", f2(x), ", base level ", f2(t)],
        3: lambda: ["BBB OAS at ", f2(x), "%, base level ", f2(t), "%"],
        4: lambda: ["BBB OAS z-score at ", f2(x), ", base level ", f2(t)],
        5: lambda: ["HY-BBB spread at ", f2(gap), "%, z-score ", f2(x), ", base level ", f2(t)],
        6: lambda: ["SOFR-EFFR spread at ", fixed(x, 1), " bps, base level ", fixed(t, 1), " bps"],
        7: lambda: ["SOFR-EFFR z-score at ", f2(x), ", base level ", f2(t)],
        8: lambda: ["RRP total z-score at ", f2(x), ", base level ", f2(t)],
        9: lambda: ["Repo total z-score at ", f2(x), ", base level ", f2(t)],
        10: lambda: ["Regime ", classify_regime(x), " at stress probability ", f2(x)],
    }[rule.order]()
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in texts])


def metric_rows(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rule inputs in long form ``(keys, metric, obs_date, v, rn)``, non-missing only.

    Read from the per-date panel (``stress.daily_panel``): a signal's value is
    metric ``<signal>``, its z-score ``<signal>_z``, the stress probability
    ``stress_prob``. Only the last ``RUN_LENGTH`` values of each metric are
    kept (``rn`` 1 is the latest), which is all the rules look at.
    """
    wanted = []
    for metric in RULE_METRICS:
        if metric == STRESS_PROB:
            col = F.when(F.col("on_calendar"), F.col("stress_prob"))
        elif metric.endswith("_z"):
            col = F.col(f"z_{metric[:-2]}")
        else:
            col = F.col(f"v_{metric}")
        wanted.append(F.struct(F.lit(metric).alias("metric"), col.alias("v")))
    rows = daily.select(*keys, "obs_date", F.inline(F.array(*wanted))).where(F.col("v").isNotNull())
    w = Window.partitionBy(*keys, "metric").orderBy(F.col("obs_date").desc())
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= RUN_LENGTH)


def latest_stats(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per entity with, for every metric m: ``m__x`` (latest value),
    ``m__d`` (its date) and ``m__run<n>`` (count and minimum of the n latest)."""
    m, rn, v = F.col("metric"), F.col("rn"), F.col("v")
    aggs = []
    for metric in RULE_METRICS:
        this = m == F.lit(metric)
        aggs += [
            F.max(F.when(this & (rn == 1), v)).alias(f"{metric}__x"),
            F.max(F.when(this & (rn == 1), F.col("obs_date"))).alias(f"{metric}__d"),
        ]
        for n in sorted({r.run_n for r in RULES if r.metric == metric and r.run_n}):
            aggs += [
                F.count(F.when(this & (rn <= n), v)).alias(f"{metric}__c{n}"),
                F.min(F.when(this & (rn <= n), v)).alias(f"{metric}__m{n}"),
            ]
    return metrics.groupBy(*keys).agg(*aggs)


def default_levels(settings) -> Levels:
    return lambda name: F.lit(float(getattr(settings, name)))


def evaluate_rules(stats: DataFrame, levels: Levels, keys: Sequence[str] = KEYS, rules=RULES) -> DataFrame:
    """Fired alerts ``(keys, rule_order, category, name, severity, message,
    obs_date, value, threshold)``, at most one row per entity and rule."""
    gap = F.col(f"{HY_MINUS_BBB}__x")
    fired = []
    for r in rules:
        x = F.col(f"{r.metric}__x")
        cond = x >= r.trigger(levels)
        if r.run_n:
            run = (F.col(f"{r.metric}__c{r.run_n}") >= r.run_n) & (
                F.col(f"{r.metric}__m{r.run_n}") >= r.run_level(levels)
            )
            cond = cond | F.coalesce(run, F.lit(False))
        severity = F.lit("medium") if r.high is None else F.when(x >= r.high(levels), "high").otherwise("medium")
        threshold = r.threshold(levels)
        alert = F.struct(
            F.lit(r.order).alias("rule_order"),
            F.lit(r.category).alias("category"),
            F.lit(r.name).alias("name"),
            severity.alias("severity"),
            _message(r, x, threshold, gap).alias("message"),
            F.col(f"{r.metric}__d").alias("obs_date"),
            x.alias("value"),
            threshold.alias("threshold"),
        )
        fired.append(F.when(x.isNotNull() & F.coalesce(cond, F.lit(False)), alert))
    return stats.select(*keys, F.inline(F.filter(F.array(*fired), lambda a: a.isNotNull())))
