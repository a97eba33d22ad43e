"""Decoders from raw JSON response bodies to dated values.

Bodies are parsed once into ``VariantType`` (``try_parse_json``: a truncated or
non-JSON body becomes NULL instead of failing the job), arrays are exploded
with their positions, and fields are read with the alias rules of
``functions.json_fields``. Only the search for nested records runs in Python.

Three body shapes are known:

* FRED: ``{"observations": [{"date", "value"}, ...]}``;
* reference rates: ``{"refRates": [{"effectiveDate", "type", "percentRate", ...}]}``;
* repo operations: ``{"repo": {"operations": [...]}, "reverseRepo": {"operations": [...]}}``;

and swap bodies of any shape are searched for record arrays at any depth.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Optional
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.functions.json_fields import (
    as_array,
    as_map,
    coerce_date,
    coerce_float,
    field,
    first_present_key,
    is_object,
)
from stress_signals.session import materialize
from stress_signals.sources.nested import search_records
from stress_signals.sources.responses import dataset_name

FRED = ("fred",)
RATES = ("reference_rates", "rates")
REPO = ("repo_reverse_repo", "rp")
SWAPS = ("central_bank_liquidity_swaps", "cbls")

RATE_DATE = ("effectiveDate", "date")
RATE_VALUE = ("percentRate", "value", "index", "average30day", "average90day", "average180day")
REPO_DATE = ("operationDate", "effectiveDate", "date")
REPO_AMOUNT = ("totalAmtAccepted", "totalAcceptedAmt", "totalAmtSubmitted", "acceptedAmount", "amount", "value")
SWAP_KEY = ("type", "series", "seriesId", "metric", "counterparty")
SWAP_DATE = ("operationDate", "effectiveDate", "date", "asOfDate")
SWAP_VALUE = (
    "value",
    "amount",
    "total",
    "outstanding",
    "usdAmount",
    "dollarAmount",
    "totalAmtAccepted",
    "totalAmtSubmitted",
)

# Chosen responses whose ids are sent to all executors, 8 MB of them.
LISTED = 1_000_000

# Catalog keys naming the repo side, the reverse-repo side, or both.
REPO_SIDE_KEYS = ("", "REPO_TOTAL", "REPO_TOTAL_ACCEPTED")
REVERSE_SIDE_KEYS = ("RRP_TOTAL", "RRP_TOTAL_ACCEPTED", "REVERSE_REPO_TOTAL")
BOTH_SIDES_KEY = "ALL"


def parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumn("doc", F.try_parse_json(F.col("body")))


def in_window(d: Column, as_of: Optional[dt.date], lookback_days: Optional[int]) -> Column:
    """Inside ``[as_of - lookback_days, as_of]``; always true without a run date."""
    if as_of is None:
        return F.lit(True)
    return (d >= F.date_sub(F.lit(as_of), lookback_days)) & (d <= F.lit(as_of))


def numbered(elements: Column) -> Column:
    """The elements ``e`` of an array with their 0-based position ``pos``."""
    return F.transform(elements, lambda e, i: F.struct(i.alias("pos"), e.alias("e")))


def dated_values(elements: Column, dates, values, as_of: Optional[dt.date] = None, lookback_days: Optional[int] = None) -> Column:
    """Numbered elements that have a date in the window and a value, as ``obs_date`` and ``value`` instead of ``e``.

    Fields are read inside the array, each once and the value only where the date
    counts. A filter on fields of exploded elements would read them once for every
    mention, and one on whole bodies would be moved before the join that picks them.
    """
    dated = F.transform(elements, lambda x: x.withField("obs_date", coerce_date(x["e"], *dates)))
    inside = F.filter(dated, lambda x: x["obs_date"].isNotNull() & in_window(x["obs_date"], as_of, lookback_days))
    valued = F.transform(inside, lambda x: x.withField("value", coerce_float(x["e"], *values)).dropFields("e"))
    return F.filter(valued, lambda x: x["value"].isNotNull())


def with_catalog(responses: DataFrame, catalog: DataFrame, names, enabled_only: bool = False) -> DataFrame:
    """Responses whose request matches a catalog row of one dataset family.

    Adds ``series_id`` and the target ``target_key`` (trimmed, upper-cased). The
    catalog is tiny; Spark broadcasts it after checking its size against the
    broadcast threshold.
    """
    cat = catalog.where(dataset_name().isin(*names))
    if enabled_only:
        cat = cat.where(F.col("enabled"))
    cat = cat.select(
        "request_id",
        "series_id",
        F.upper(F.trim(F.col("key"))).alias("target_key"),
    )
    return responses.join(cat, "request_id")


# ---------------------------------------------------------------- FRED


def fred_elements(responses: DataFrame, route_by_dataset: bool = True, keep=()) -> DataFrame:
    """FRED bodies with their verdict: ``(response_id, entity_id, error, obs)``.

    ``error`` is NULL for a usable body and a reason otherwise; ``obs`` is the
    observations array. With ``route_by_dataset`` only successful responses
    whose own dataset is FRED are read.
    """
    if route_by_dataset:
        responses = responses.where((F.col("http_status") == 200) & (dataset_name() == "fred"))
    doc = parsed(responses)
    obs = as_array(F.col("doc"), "$.observations")
    err_code = field(F.col("doc"), "error_code")

    def has_field(name: str) -> Column:
        return F.exists(obs, lambda e: field(e, name).isNotNull())

    error = (
        F.when(F.col("doc").isNull(), "body is not valid JSON")
        .when(~is_object(F.col("doc")), "body is not a JSON object")
        .when(err_code.isNotNull() & ~F.is_variant_null(err_code), F.concat(F.lit("error_code "), F.to_json(err_code)))
        .when(obs.isNull(), "no observations array")
        .when((F.size(obs) > 0) & ~has_field("date"), "observations lack a date field")
        .when((F.size(obs) > 0) & ~has_field("value"), "observations lack a value field")
    )
    extra = [c for c in ("series_id", *keep) if c in responses.columns]
    return doc.select("response_id", "entity_id", *extra, error.alias("error"), obs.alias("obs"))


def fred_observations(
    responses: DataFrame,
    with_rejects: bool = False,
    route_by_dataset: bool = True,
    as_of: Optional[dt.date] = None,
    lookback_days: Optional[int] = None,
    keep=(),
):
    """Dated values of FRED bodies, within the lookback if there is a run date; error bodies give no rows.

    With ``with_rejects`` returns ``(rows, rejects)`` where rejects lists the
    error bodies with a reason.
    """
    bodies = fred_elements(responses, route_by_dataset, keep)
    usable = F.when(F.col("error").isNull(), F.col("obs"))
    kept = [c for c in bodies.columns if c not in ("error", "obs")]
    rows = bodies.select(*kept, F.inline(dated_values(numbered(usable), ["date"], ["value"], as_of, lookback_days)))
    if not with_rejects:
        return rows
    rejects = bodies.where(F.col("error").isNotNull()).select("response_id", "entity_id", F.col("error").alias("reason"))
    return rows, rejects


# ---------------------------------------------------------------- reference rates


def rate_elements(responses: DataFrame) -> DataFrame:
    """Every object element of ``refRates`` with its 0-based position."""
    doc = parsed(responses)
    return (
        doc.select("*", F.posexplode(as_array(F.col("doc"), "$.refRates")).alias("pos", "e"))
        .where(is_object(F.col("e")))
        .withColumn("pos", F.col("pos").cast("int"))
        .drop("doc", "body")
    )


def rate_type_matches(rate_type: Column, target: Column) -> Column:
    """A typed element matches an empty or ALL target, or its upper-cased type."""
    typed = rate_type.isNotNull() & (rate_type != "")
    return typed & ((target == "") | (target == "ALL") | (F.upper(rate_type) == target))


def key_filter(responses: DataFrame, target: str = "SOFR") -> DataFrame:
    """Reference-rate elements of the requested type (target trimmed, upper-cased)."""
    el = rate_elements(responses.where(dataset_name().isin(*RATES)))
    rate_type = field(F.col("e"), "type", "string")
    return el.where(rate_type_matches(rate_type, F.lit(target.strip().upper()))).select(
        "response_id", "pos", rate_type.alias("rate_type")
    )


def reference_rates(
    responses: DataFrame, catalog: DataFrame, as_of: dt.date, lookback_days: int, enabled_only: bool = False, keep=()
) -> DataFrame:
    """Dated rates of the catalog's rate type, within the lookback."""
    doc = parsed(with_catalog(responses, catalog, RATES, enabled_only))
    # Only objects have a type.
    typed = F.filter(
        numbered(as_array(F.col("doc"), "$.refRates")), lambda x: rate_type_matches(field(x["e"], "type", "string"), F.col("target_key"))
    )
    rates = doc.select("*", F.inline(dated_values(typed, RATE_DATE, RATE_VALUE, as_of, lookback_days)))
    return rates.select("response_id", "entity_id", "pos", "obs_date", "value", "series_id", *keep)


def rate_fields(responses: DataFrame) -> DataFrame:
    """Every rate element with its coerced date and value (NULL when no alias parses)."""
    el = rate_elements(responses.where(dataset_name().isin(*RATES)))
    return el.select(
        "response_id",
        "pos",
        coerce_date(F.col("e"), *RATE_DATE).alias("obs_date"),
        coerce_float(F.col("e"), *RATE_VALUE).alias("value"),
    )


# ---------------------------------------------------------------- repo operations


def _operation_type_is_reverse(e: Column) -> Column:
    return F.upper(F.coalesce(field(e, "operationType", "string"), F.lit(""))).contains("REVERSE")


def with_operations(responses: DataFrame) -> DataFrame:
    """Add ``operations``: the elements ``e`` of ``repo.operations``, then of
    ``reverseRepo.operations``, with ``source``, ``pos``, ``is_reverse`` and ``side``.

    Operations get their side the way the NY Fed client sorts them. Repo rows
    always come from ``repo.operations`` (non-reverse types). Reverse rows come
    from ``reverseRepo.operations`` when it is non-empty, otherwise from
    ``repo.operations``; in both cases only REVERSE types. The others have none.
    """
    none = F.array().cast("array<variant>")
    repo, reverse = (F.coalesce(as_array(F.col("doc"), f"$.{source}.operations"), none) for source in ("repo", "reverseRepo"))
    bodies = parsed(responses).withColumns({"_repo": repo, "_reverse": reverse}).drop("doc", "body")

    def tagged(elements: str, source: str, side: Callable[[Column], Column]) -> Column:
        marked = F.transform(numbered(F.col(elements)), lambda x: x.withField("is_reverse", _operation_type_is_reverse(x["e"])))
        return F.transform(
            marked,
            lambda x: F.struct(
                F.lit(source).alias("source"), x["pos"].alias("pos"), x["is_reverse"].alias("is_reverse"), side(x["is_reverse"]).alias("side"), x["e"].alias("e")
            ),
        )

    alone = F.size("_reverse") == 0
    of_repo = tagged("_repo", "repo", lambda rev: F.when(~rev, "repo").when(alone, "reverse"))
    of_reverse = tagged("_reverse", "reverseRepo", lambda rev: F.when(rev, "reverse"))
    return bodies.withColumn("operations", F.concat(of_repo, of_reverse)).drop("_repo", "_reverse")


def split_operation_type(responses: DataFrame) -> DataFrame:
    """Each object operation marked reverse repo when its type contains REVERSE."""
    bodies = with_operations(responses.where(dataset_name().isin(*REPO)))
    objects = F.filter("operations", lambda x: is_object(x["e"]))
    return bodies.select("response_id", F.inline(objects)).select("response_id", "source", "pos", "is_reverse")


def repo_operations(responses: DataFrame) -> DataFrame:
    bodies = with_operations(responses.where(dataset_name().isin(*REPO)))
    sided = F.filter("operations", lambda x: x["side"].isNotNull() & is_object(x["e"]))
    records = F.transform(
        sided, lambda x: x.withField("obs_date", coerce_date(x["e"], *REPO_DATE)).withField("amount", coerce_float(x["e"], *REPO_AMOUNT)).dropFields("e")
    )
    return bodies.select("response_id", "entity_id", F.inline(records)).select("response_id", "entity_id", "side", "source", "pos", "obs_date", "amount")


def daily_totals(responses: DataFrame) -> DataFrame:
    """Reverse-repo amounts summed per entity and date (no row for empty days)."""
    rec = repo_operations(responses)
    return (
        rec.where((F.col("side") == "reverse") & F.col("obs_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("entity_id", "obs_date")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n_records"))
    )


def repo_totals_by_key(
    responses: DataFrame, catalog: DataFrame, as_of: dt.date, lookback_days: int, enabled_only: bool = False, keep=()
) -> DataFrame:
    """Daily totals of the sides a catalog key names; unknown keys give no rows."""
    bodies = with_operations(with_catalog(responses, catalog, REPO, enabled_only))
    key = F.col("target_key")

    def wanted(side: Column) -> Column:
        named = ((side == "repo") & key.isin(*REPO_SIDE_KEYS)) | ((side == "reverse") & key.isin(*REVERSE_SIDE_KEYS))
        return side.isNotNull() & ((key == BOTH_SIDES_KEY) | named)

    asked = F.filter("operations", lambda x: wanted(x["side"]))
    return (
        bodies.select("*", F.inline(dated_values(asked, REPO_DATE, REPO_AMOUNT, as_of, lookback_days)))
        .groupBy("response_id", "entity_id", *keep, "series_id", "obs_date")
        .agg(F.sum("value").alias("total"))
    )


# ---------------------------------------------------------------- nested records

def nested_records(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Records as compact JSON text (key order inside a record is free)."""
    return search_records(responses).select("response_id", "path", "depth", "record")


def swap_keys(spark: SparkSession, responses: DataFrame) -> DataFrame:
    rec = search_records(responses, shallow=True).withColumn("record", F.try_parse_json("record"))
    return rec.select("response_id", "path", first_present_key(F.col("record"), *SWAP_KEY).alias("key"))


def liquidity_swaps(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    as_of: dt.date,
    lookback_days: int,
    enabled_only: bool = False,
    keep=(),
) -> DataFrame:
    """Dated swap amounts of records whose key matches the catalog key.

    Records without a key are kept; same-day rows are not summed. Each body is
    searched once, however many catalog rows ask for it.
    """
    rows = catalog.where(F.col("enabled")) if enabled_only else catalog
    asked = rows.where(dataset_name().isin(*SWAPS)).select("request_id").distinct()
    found = search_records(responses.join(asked, "request_id", "left_semi"), shallow=True, keep=keep)
    rec = with_catalog(found, catalog, SWAPS, enabled_only).withColumn("record", F.try_parse_json("record"))
    target = F.col("target_key")
    record = F.array(F.struct("position", F.col("record").alias("e")))
    matching = F.filter(record, lambda x: target.isin("", "ALL") | first_present_key(x["e"], *SWAP_KEY).isin(target, F.lit("")))
    values = dated_values(matching, SWAP_DATE, SWAP_VALUE, as_of, lookback_days)
    return rec.select("response_id", "entity_id", *keep, "series_id", "path", F.inline(values))


# ---------------------------------------------------------------- routing


def chosen_responses(responses: DataFrame, selected: DataFrame) -> tuple[DataFrame, Optional[DataFrame]]:
    """The responses that ``selected`` decides for, and the choice that is left to make after decoding.

    The choice is made at once. Its first and last fetch day bound what is read of
    the responses, and its ids pick the rows while they are not too many to send
    to all executors; then no choice is left. Beyond that the rows of these days
    stay, and their values meet ``selected`` after decoding.
    """
    decided = materialize(selected.where(F.col("status") == "ok").select("response_id", "fetch_date"))
    n, first, last = decided.agg(F.count("*"), F.min("fetch_date"), F.max("fetch_date")).first()
    if not n:
        return responses.limit(0), None
    begin, end = (dt.datetime.combine(day, dt.time()) for day in (first, last + dt.timedelta(days=1)))
    read = responses.where((F.col("fetched_at") >= F.lit(begin).cast("timestamp_ntz")) & (F.col("fetched_at") < F.lit(end).cast("timestamp_ntz")))
    if n > LISTED:
        return read, selected
    return read.join(F.broadcast(decided.select("response_id")), "response_id", "left_semi"), None


def decode_chosen(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    selected: Optional[DataFrame],
    as_of: Optional[dt.date] = None,
    lookback_days: Optional[int] = None,
):
    """Decode each chosen response with the decoder its catalog dataset names.

    ``selected`` holds the decisive attempts (``select_response``), or is None if
    all responses are; only enabled catalog rows route. Returns ``(rows, errors)``:
    ``rows`` are ``(response_id, entity_id, series_id, fetch_date, fetched_at,
    obs_date, value, seq)`` with ``seq`` the document order inside the body;
    ``errors`` lists chosen responses whose catalog dataset has no decoder.
    """

    def decisive(df: DataFrame) -> DataFrame:
        return df if selected is None else df.join(selected.where(F.col("status") == "ok").select("response_id"), "response_id", "left_semi")

    # Bodies are decoded where they are read; only dated values meet the choice of attempts.
    bodies = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    cat = catalog.where(F.col("enabled"))
    fred_cat = cat.where(dataset_name().isin(*FRED)).select("request_id", "series_id")
    window, keep = (as_of, lookback_days), ("fetched_at",)
    fred = fred_observations(bodies.join(fred_cat, "request_id"), False, False, *window, keep)
    rates = reference_rates(bodies, catalog, *window, enabled_only=True, keep=keep)
    repo = repo_totals_by_key(bodies, catalog, *window, enabled_only=True, keep=keep).withColumnRenamed("total", "value")
    swaps = liquidity_swaps(spark, bodies, catalog, *window, enabled_only=True, keep=keep)
    rows = None
    for values, seq in ((fred, F.col("pos")), (rates, F.col("pos")), (repo, F.lit(0)), (swaps, F.col("position"))):
        part = values.select(
            "response_id", "entity_id", "series_id", F.to_date("fetched_at").alias("fetch_date"), "fetched_at", "obs_date", "value", seq.cast("bigint").alias("seq")
        )
        rows = rows.unionByName(part) if rows else part
    known = [*FRED, *RATES, *REPO, *SWAPS]
    routes = cat.select("request_id", F.col("dataset").alias("catalog_dataset"))
    errors = (
        decisive(responses.drop("body")).join(routes, "request_id")
        .where(~dataset_name("catalog_dataset").isin(*known))
        .select(
            "response_id",
            "entity_id",
            "request_id",
            F.concat(F.lit("unknown dataset "), F.col("catalog_dataset")).alias("reason"),
        )
    )
    return decisive(rows), errors


def load_series(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    selected: Optional[DataFrame],
    as_of: dt.date,
    lookback_days: int,
):
    """Named series from the chosen responses, one row per entity, series and date.

    A date repeated within one decoded body keeps its last occurrence in
    document order, and across fetches the latest fetch wins. Returns
    ``(series, errors)``.
    """
    rows, errors = decode_chosen(spark, responses, catalog, selected, as_of, lookback_days)
    latest = (
        rows.groupBy("entity_id", "series_id", "obs_date")
        .agg(F.max(F.struct("fetch_date", "fetched_at", "response_id", "seq", "value")).alias("w"))
        .select("entity_id", "series_id", "obs_date", F.col("w.value").alias("value"))
    )
    return latest, errors


def decode_fetches(spark: SparkSession, responses: DataFrame, catalog: DataFrame, selected: DataFrame):
    """Decoded rows of every fetch: ``(entity_id, series_id, fetch_date, obs_date, value)``.

    No lookback filter; within one fetch a repeated date keeps its last
    occurrence in document order. Returns ``(rows, errors)``.
    """
    rows, errors = decode_chosen(spark, responses, catalog, selected)
    per_fetch = (
        rows.groupBy("entity_id", "series_id", "fetch_date", "obs_date")
        .agg(F.max(F.struct("fetched_at", "response_id", "seq", "value")).alias("w"))
        .select("entity_id", "series_id", "fetch_date", "obs_date", F.col("w.value").alias("value"))
    )
    return per_fetch, errors
