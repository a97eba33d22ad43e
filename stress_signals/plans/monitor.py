"""The monitor run: clean series -> signals -> stress -> alerts.

Plan shape. The observation log is deduplicated on its full key
(entity, series, date), which spreads a hot entity over many tasks and
combines its repeated re-deliveries map-side. The clean rows in the lookback
are then hash-partitioned once by the run keys (entity, or run date and
entity). Every later step -- the alignment aggregate, the rate fill and rolling
windows, the score aggregate and the rule aggregate -- groups or windows by
keys that start with those columns, so no further exchange is planned. After
deduplication an entity holds at most (lookback days x 6) rows, so the single
partitioning by entity is not skewed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stress_signals.config import DEFAULT_SETTINGS, LEVEL_SETTINGS, Z_SIGNALS, MonitorSettings
from stress_signals.operators import align, rules, stress, windows
from stress_signals.operators.observations import current_observations, lookback_filter
from stress_signals.session import materialize

KEYS = ("entity_id",)
ALERT_COLUMNS = (
    "rule_order",
    "category",
    "name",
    "severity",
    "message",
    "obs_date",
    "value",
    "threshold",
)


def clean_in_lookback(obs: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean series of the log restricted to the run's lookback window.

    The date filter is applied before deduplication (the date is part of the
    key, so the result is the same) and is pushed into the Parquet scan.
    """
    in_range = lookback_filter(obs, settings.as_of, settings.lookback_days)
    return current_observations(in_range).select("entity_id", "series_id", "obs_date", "value")


@dataclass
class MonitorRun:
    """Lazily built DataFrames of one monitor evaluation.

    ``clean`` holds ``(keys, series_id, obs_date, value)`` already restricted
    to each run's lookback. ``window`` is an int, or the name of a per-row
    window column carried by ``clean``; ``include_repo`` a bool or a boolean
    column; ``levels`` maps a setting name to its level column.
    """

    clean: DataFrame
    keys: Sequence[str] = KEYS
    window: object = DEFAULT_SETTINGS.window
    include_repo: object = DEFAULT_SETTINGS.include_repo
    levels: Optional[rules.Levels] = None
    partition: bool = True
    partitions: Optional[int] = None
    share: bool = False
    spread_decimals: Optional[int] = None

    def __post_init__(self):
        self.keys = tuple(self.keys)
        if self.levels is None:
            self.levels = rules.default_levels(DEFAULT_SETTINGS)
        self._cache = {}

    @classmethod
    def from_settings(cls, clean: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS, keys=KEYS) -> "MonitorRun":
        return cls(
            clean,
            keys=keys,
            window=settings.window,
            include_repo=settings.include_repo,
            levels=rules.default_levels(settings),
            spread_decimals=settings.spread_decimals,
        )

    def use_signals(self, signals: DataFrame) -> None:
        """Take precomputed signal rows ``(keys, signal, obs_date, value, n, mean,
        sd, z)`` instead of building them from ``clean``."""
        self._cache["signals"] = signals

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def _carry(self) -> list:
        """Per-row setting columns that travel with the rows (per-entity runs)."""
        base = {*self.keys, "series_id", "obs_date", "value"}
        return [c for c in self.clean.columns if c not in base]

    @property
    def partitioned(self) -> DataFrame:
        """The clean rows hash-partitioned by the run keys.

        The partition count is explicit (``partitions``, else the session's
        ``spark.sql.shuffle.partitions``) so adaptive execution does not merge
        the CPU-bound window stages into a few tasks when the input is small
        in bytes.
        """

        def build():
            if not self.partition:
                return self.clean
            n = self.partitions or int(self.clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            return self.clean.repartition(n, *self.keys)

        return self._memo("partitioned", build)

    @property
    def wide(self) -> DataFrame:
        """One row per run key and date, a column per input series."""

        def build():
            keys = [*self.keys, *self._carry]
            return align.align_series(self.partitioned, keys=keys)

        return self._memo("wide", build)

    @property
    def filled(self) -> DataFrame:
        return self._memo(
            "filled", lambda: align.with_rates_filled(self.wide, keys=self.keys, spread_decimals=self.spread_decimals)
        )

    @property
    def signals(self) -> DataFrame:
        """``(keys, signal, obs_date, value, n, mean, sd, z)``: the signal panel
        with rolling statistics (z only for the z-scored signals)."""

        def build():
            repo = F.col(self.include_repo) if isinstance(self.include_repo, str) else self.include_repo
            long = align.to_signals(self.filled.select("*"), repo, keys=[*self.keys, *self._carry])
            return self._with_z(long)

        return self._memo("signals", build)

    def _with_z(self, long: DataFrame) -> DataFrame:
        stats = windows.rolling_stats(long, self.window, keys=self.keys)
        return stats.withColumn("z", F.when(F.col("signal").isin(*Z_SIGNALS), F.col("z")))

    @property
    def stats(self) -> DataFrame:
        """Rolling statistics of the z-scored signals (n, mean, sd per row)."""
        return self.signals.where(F.col("signal").isin(*Z_SIGNALS))

    @property
    def daily(self) -> DataFrame:
        """Per entity and date: every signal's value and z side by side, and the score.

        With ``share`` the panel is materialized (checkpointed) when first built:
        a query that reads it several times -- report tables joined together --
        then scans it instead of recomputing the window chain per branch.
        """

        def build():
            d = stress.daily_panel(self.signals, keys=self.keys)
            return materialize(d) if self.share else d

        return self._memo("daily", build)

    @property
    def scores(self) -> DataFrame:
        return self._memo("scores", lambda: stress.scores_of(self.daily, keys=self.keys))

    @property
    def stress(self) -> DataFrame:
        return self._memo("stress", lambda: stress.stress_panel(self.scores, keys=self.keys))

    @property
    def rule_stats(self) -> DataFrame:
        def build():
            metrics = rules.metric_rows(self.daily, keys=self.keys)
            return rules.latest_stats(metrics, keys=[*self.keys])

        return self._memo("rule_stats", build)

    def alerts(self, rule_set=rules.RULES, level_columns: Optional[DataFrame] = None) -> DataFrame:
        stats = self.rule_stats
        if level_columns is not None:
            stats = stats.join(level_columns, on=list(self.keys), how="left")
        return rules.evaluate_rules(stats, self.levels, keys=self.keys, rules=rule_set)


def signal_panel(obs: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    run = MonitorRun.from_settings(clean_in_lookback(obs, settings), settings)
    return run.signals.select("entity_id", "signal", "obs_date", "value", "z")


def stress_alerts(obs: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The flagship: fired rules per entity from the observation log as of a date."""
    run = MonitorRun.from_settings(clean_in_lookback(obs, settings), settings)
    return run.alerts().select("entity_id", *ALERT_COLUMNS)


def settings_levels(settings_df: DataFrame, defaults: MonitorSettings = DEFAULT_SETTINGS) -> rules.Levels:
    """Level accessor for per-entity settings joined as ``set_<name>`` columns."""

    def level(name: str) -> Column:
        return F.coalesce(F.col(f"set_{name}"), F.lit(float(getattr(defaults, name))))

    return level


def entity_run(clean: DataFrame, settings_df: DataFrame, defaults: MonitorSettings = DEFAULT_SETTINGS) -> tuple[MonitorRun, DataFrame]:
    """The monitor on clean series under each entity's own settings, and the columns of its levels.

    Settings rows are joined by entity (one row per entity at most; Spark
    broadcasts the side only when its estimated size is under the broadcast
    threshold). The rolling window then varies per row, which the per-row window
    path of ``rolling_stats`` handles exactly.
    """
    s = settings_df.select(
        "entity_id",
        F.col("rolling_window").alias("_window"),
        F.col("lookback_days").alias("_lookback"),
        F.col("include_repo").alias("_repo"),
        *[F.col(name).alias(f"set_{name}") for name in LEVEL_SETTINGS],
    )
    own = (
        clean.join(s.select("entity_id", "_window", "_lookback", "_repo"), "entity_id", "left")
        .select(
            "entity_id",
            "series_id",
            "obs_date",
            "value",
            F.coalesce("_window", F.lit(defaults.window)).alias("_window"),
            F.coalesce("_lookback", F.lit(defaults.lookback_days)).alias("_lookback"),
            F.coalesce("_repo", F.lit(defaults.include_repo)).alias("_repo"),
        )
        .where(F.col("obs_date") >= F.date_sub(F.lit(defaults.as_of), F.col("_lookback")))
        .drop("_lookback")
    )
    run = MonitorRun(own, keys=KEYS, window="_window", include_repo="_repo", levels=settings_levels(s, defaults))
    return run, s.select("entity_id", *[f"set_{name}" for name in LEVEL_SETTINGS])


def entity_settings_monitor(
    obs: DataFrame, settings_df: DataFrame, defaults: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert rules with each entity's own window, lookback, repo switch and levels.

    The log is deduplicated first (on the full key, so a hot entity spreads out);
    the settings then meet the much smaller clean rows.
    """
    clean = current_observations(obs.where(F.col("obs_date") <= F.lit(defaults.as_of)))
    run, levels = entity_run(clean, settings_df, defaults)
    return run.alerts(level_columns=levels).select("entity_id", *ALERT_COLUMNS)
