"""Small invented inputs for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from stress_signals.sources.tables import OBSERVATIONS_SCHEMA, RESPONSES_SCHEMA

AS_OF = dt.date(2026, 12, 31)
LANDED = dt.datetime(2026, 12, 31, 18, 0)


def day(i: int) -> dt.date:
    """The i-th of a run of consecutive dates ending at the run date."""
    return AS_OF - dt.timedelta(days=100 - i)


def series_rows(entity: int, series: str, values, start: int = 0, ingested=LANDED):
    return [
        (entity, series, day(start + i), None if v is None else float(v), ingested)
        for i, v in enumerate(values)
        if v is not ...
    ]


def obs_df(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def responses_df(spark, rows):
    """rows: dicts with any of the response columns; missing ones are NULL."""
    names = [f.name for f in RESPONSES_SCHEMA.fields]
    defaults = {"source_rank": 1, "attempt": 1, "http_status": 200, "fetched_at": LANDED, "entity_id": 1}
    full = []
    for i, r in enumerate(rows):
        rec = {**defaults, "response_id": i + 1, **r}
        full.append(tuple(rec.get(n) for n in names))
    return spark.createDataFrame(full, RESPONSES_SCHEMA)
