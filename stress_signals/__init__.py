"""Credit and funding stress monitoring on Spark.

The package turns landed market-data deliveries (an append-only observation
log, or the raw JSON bodies of API responses) into per-entity signals,
rolling z-scores, a blended stress score, alert rules and report tables.
Every operator is a DataFrame -> DataFrame function keyed by entity, so any
number of markets, portfolios or scenarios are evaluated in one job.
"""

from stress_signals.config import MonitorSettings

__all__ = ["MonitorSettings"]
