"""Run settings, series names and the fixed lists the monitor works from."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from typing import Optional

# The six input series an entity may deliver.
HY_OAS = "hy_oas"
BBB_OAS = "bbb_oas"
SOFR = "sofr"
EFFR = "effr"
RRP_TOTAL = "rrp_total"
REPO_TOTAL = "repo_total"
INPUT_SERIES = (HY_OAS, BBB_OAS, SOFR, EFFR, RRP_TOTAL, REPO_TOTAL)

# Derived signals.
HY_MINUS_BBB = "hy_minus_bbb"
SPREAD_BPS = "sofr_effr_spread_bps"
STRESS_SCORE = "stress_score"
STRESS_PROB = "stress_prob"

# Signals that get a rolling z-score, in the order they enter the stress score.
Z_SIGNALS = (HY_OAS, BBB_OAS, HY_MINUS_BBB, SPREAD_BPS, RRP_TOTAL, REPO_TOTAL)

# Stress-score weights of the z-scores (a missing z counts as zero).
SCORE_WEIGHTS = (
    (HY_OAS, 0.35),
    (BBB_OAS, 0.20),
    (HY_MINUS_BBB, 0.20),
    (SPREAD_BPS, 0.15),
    (RRP_TOTAL, 0.05),
    (REPO_TOTAL, 0.05),
)

# Regime cut-offs on the stress probability, highest first.
REGIME_CUTOFFS = (("CRISIS", 0.85), ("STRESS", 0.75), ("WATCH", 0.60))
NORMAL = "NORMAL"

# Fixed levels of the stress score chart.
SCORE_STRESS_LEVEL = 1.10
SCORE_CRISIS_LEVEL = 1.73


@dataclass(frozen=True)
class MonitorSettings:
    """Parameters of one monitor run; defaults are those of the daily job."""

    as_of: dt.date = dt.date(2026, 12, 31)
    lookback_days: int = 365
    window: int = 60
    include_repo: bool = False
    hy_level: float = 6.0
    bbb_level: float = 2.5
    z_level: float = 1.75
    spread_bps_level: float = 10.0
    rrp_z_level: float = 2.25
    repo_z_level: float = 2.25
    send_only_on_alert: bool = True
    title: str = "Stress Monitor"
    chart_days: int = 90
    # Round the SOFR-EFFR spread to this many decimals before it is tested and
    # z-scored (None keeps the plain double arithmetic, where 5.43 - 5.33 gives
    # 9.999999999999964 bps and misses a 10 bps level).
    spread_decimals: Optional[int] = None

    def with_(self, **changes) -> "MonitorSettings":
        return replace(self, **changes)


DEFAULT_SETTINGS = MonitorSettings()

# Per-entity override columns of the monitor_settings table.
LEVEL_SETTINGS = (
    "hy_level",
    "bbb_level",
    "z_level",
    "spread_bps_level",
    "rrp_z_level",
    "repo_z_level",
)

# Every Friday of 2026 up to Christmas: the default backfill run dates.
def default_backfill_dates() -> list[dt.date]:
    start, end = dt.date(2026, 1, 2), dt.date(2026, 12, 25)
    return [start + dt.timedelta(days=7 * i) for i in range((end - start).days // 7 + 1)]
