"""The response log: validation, error classes and the decisive attempt of a fetch.

A *fetch* is every attempt of one entity and request on one calendar day.
Attempts are ordered by source rank, attempt, time and id. FRED fetches stop
at the first success or the first fatal error and end ``empty`` when every
attempt failed transiently; NY Fed fetches take the first success or fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stress_signals.functions.json_fields import is_object

TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
# Message fragments that make a value error transient.
TRANSIENT_PHRASES = (
    "internal server error",
    "bad gateway",
    "service unavailable",
    "gateway timeout",
    "temporarily unavailable",
    "too many requests",
)
FETCH_KEY = ("entity_id", "request_id", "fetch_date")


def dataset_name(col: str = "dataset") -> Column:
    """Routing name of a dataset: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def is_success() -> Column:
    return (F.col("http_status") == 200) & F.col("error_kind").isNull()


def is_failure() -> Column:
    return F.col("error_kind").isNotNull() | ~F.coalesce(F.col("http_status") == 200, F.lit(False))


def is_transient() -> Column:
    """Transient: HTTP 429/5xx, a URL error, or a value error naming a transient cause."""
    kind = F.col("error_kind")
    msg = F.lower(F.coalesce(F.col("error_message"), F.lit("")))
    phrase = None
    for p in TRANSIENT_PHRASES:
        hit = msg.contains(p)
        phrase = hit if phrase is None else phrase | hit
    return F.coalesce(
        ((kind == "http") & F.col("http_status").isin(*TRANSIENT_STATUSES))
        | (kind == "url")
        | ((kind == "value") & phrase),
        F.lit(False),
    )


def classify_fetch_errors(responses: DataFrame) -> DataFrame:
    """One row per failed attempt with whether it is transient."""
    return responses.where(is_failure()).select("response_id", "entity_id", is_transient().alias("transient"))


def judged_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` to each landed response (``ok``, ``error`` or ``malformed``) and a ``reason``.

    Bodies are parsed once; a success whose body is missing, not JSON or not a
    JSON object is quarantined as malformed.
    """
    parsed = F.try_parse_json(F.col("body"))
    # A repeated key fails the first parser, but makes no body unreadable.
    is_json_object = is_object(parsed) | (parsed.isNull() & F.from_json("body", "map<string,string>").isNotNull())
    status = (
        F.when(is_failure(), F.lit("error"))
        .when(F.col("body").isNull() | ~is_json_object, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    reason = (
        F.when(F.col("error_kind").isNotNull(), F.concat(F.lit("error: "), F.col("error_kind"), F.lit(" "), F.coalesce(F.col("error_message"), F.lit(""))))
        .when(F.col("http_status").isNull(), F.lit("no HTTP status"))
        .when(F.col("http_status") != 200, F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("success without a body"))
        .when(~is_json_object & parsed.isNull(), F.lit("body is not valid JSON"))
        .when(~is_json_object, F.lit("body is not a JSON object"))
    )
    return responses.withColumns({"status": status, "reason": reason})


def ingest_landed_responses(responses: DataFrame) -> DataFrame:
    """The verdict on each landed response, without the response itself."""
    return judged_responses(responses).select("response_id", "entity_id", "request_id", "status", "reason")


def _attempt_order() -> Column:
    return F.struct("source_rank", "attempt", "fetched_at", "response_id")


def select_response(responses: DataFrame) -> DataFrame:
    """The decisive attempt of each fetch.

    Written as one aggregation per fetch (the first success and, for FRED, the
    first fatal error by attempt order), so it needs no sort of whole fetches
    and it combines partially before the shuffle.
    """
    order = _attempt_order()
    fred = dataset_name() == "fred"
    fetches = (
        responses.withColumn("fetch_date", F.to_date("fetched_at"))
        .groupBy(*FETCH_KEY)
        .agg(
            F.min(F.when(is_success(), order)).alias("first_ok"),
            F.min(F.when(is_failure() & ~is_transient(), order)).alias("first_fatal"),
            F.max(fred.cast("int")).alias("is_fred"),
            F.count(F.lit(1)).alias("n_attempts"),
        )
    )
    ok, fatal = F.col("first_ok"), F.col("first_fatal")
    status = (
        F.when(
            F.col("is_fred") == 1,
            F.when(ok.isNotNull() & (fatal.isNull() | (ok < fatal)), "ok").when(fatal.isNotNull(), "failed").otherwise("empty"),
        )
        .when(ok.isNotNull(), "ok")
        .otherwise("failed")
    )
    return fetches.withColumn("status", status).select(
        *FETCH_KEY,
        "status",
        F.when(F.col("status") == "ok", ok.response_id).alias("response_id"),
        F.when(F.col("status") == "ok", ok.source_rank).alias("source_rank"),
        F.col("n_attempts").cast("bigint").alias("n_attempts"),
    )


def fetch_health(selected: DataFrame) -> DataFrame:
    """Per request and day: how fetches ended and how many fell back or retried."""
    st = F.col("status")
    return selected.groupBy("request_id", "fetch_date").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(st == "ok", 1)).alias("n_ok"),
        F.count(F.when(st == "empty", 1)).alias("n_empty"),
        F.count(F.when(st == "failed", 1)).alias("n_failed"),
        F.count(F.when((st == "ok") & (F.col("source_rank") > 1), 1)).alias("n_fallback"),
        F.count(F.when(F.col("n_attempts") > 1, 1)).alias("n_retried"),
    )
