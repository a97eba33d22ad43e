"""Decoding of invented response bodies (FRED, reference rates, repo, swaps)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stress_signals.sources import decoders, responses as resp
from stress_signals.sources.tables import CATALOG_SCHEMA
from tests.helpers import LANDED, responses_df

AS_OF = dt.date(2024, 6, 30)
D2, D3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_fred_body(spark):
    body = json.dumps({"observations": [{"date": "2024-01-01", "value": "."}, {"date": "2024-01-02", "value": "3.54"}]})
    bad = [
        json.dumps({"error_code": 400, "error_message": "bad"}),
        json.dumps({"observations": [{"value": "1"}]}),
        "{truncated",
        json.dumps({"observations": []}),
    ]
    df = responses_df(spark, [{"dataset": " FRED ", "body": body}] + [{"dataset": "fred", "body": b} for b in bad])
    rows, rejects = decoders.fred_observations(df, with_rejects=True)
    assert [(r.obs_date, r.value, r.pos) for r in rows.collect()] == [(D2, 3.54, 1)]
    assert sorted(r.response_id for r in rejects.collect()) == [2, 3, 4]


RATES = {
    "refRates": [
        {"type": "sofr", "effectiveDate": "2024-01-02T08:00:00Z", "percentRate": 5.4},
        {"type": "SOFR", "effectiveDate": "bad", "date": "2024-01-03", "percentRate": ".", "value": "5.39"},
        {"type": "EFFR", "effectiveDate": "2024-01-02", "percentRate": 5.33},
        {"effectiveDate": "2024-01-04", "percentRate": 9},
        7,
    ]
}


def test_reference_rates(spark):
    df = responses_df(spark, [{"request_id": "r", "dataset": "rates", "body": json.dumps(RATES)}])
    cat = catalog(spark, [("sofr", "r", " Reference_Rates", " sofr ", True)])
    got = [(r.obs_date, r.value) for r in decoders.reference_rates(df, cat, AS_OF, 365).orderBy("pos").collect()]
    assert got == [(D2, 5.4), (D3, 5.39)]
    keys = [r.pos for r in decoders.key_filter(df, "ALL").orderBy("pos").collect()]
    assert keys == [0, 1, 2]


REPO = {
    "repo": {
        "operations": [
            {"operationType": "Reverse Repo", "operationDate": "2024-01-02", "totalAmtAccepted": "1,200"},
            {"operationType": "Repo", "operationDate": "2024-01-02", "totalAmtAccepted": 0, "totalAmtSubmitted": 99},
            {"operationDate": "2024-01-02", "amount": 50},
            7,
        ]
    }
}


@pytest.mark.parametrize("key,total", [("REPO_TOTAL", 50.0), ("RRP_TOTAL", 1200.0), ("ALL", 1250.0), ("other", None)])
def test_repo_totals(spark, key, total):
    df = responses_df(spark, [{"request_id": "r", "dataset": "rp", "body": json.dumps(REPO)}])
    cat = catalog(spark, [("x", "r", "repo_reverse_repo", key, True)])
    got = [r.total for r in decoders.repo_totals_by_key(df, cat, AS_OF, 365).collect()]
    assert got == ([] if total is None else [total])


def test_reverse_source_takes_over(spark):
    body = dict(REPO, reverseRepo={"operations": [{"operationDate": "2024-01-02", "amount": 5}]})
    df = responses_df(spark, [{"request_id": "r", "dataset": "rp", "body": json.dumps(body)}])
    cat = catalog(spark, [("x", "r", "rp", "RRP_TOTAL", True)])
    assert decoders.repo_totals_by_key(df, cat, AS_OF, 365).count() == 0


SWAPS = {
    "swaps": {
        "operations": [
            {"counterparty": "ecb", "operationDate": "2024-01-02", "amount": 10, "legs": [{"date": "2024-01-03", "value": 3}]},
            {"counterparty": "BOJ", "operationDate": "2024-01-02", "amount": 20},
        ],
        "mixed": [1, {"date": "2024-01-04", "value": 99}],
    }
}


def test_nested_records_and_swaps(spark):
    df = responses_df(spark, [{"request_id": "s", "dataset": "cbls", "body": json.dumps(SWAPS)}])
    paths = sorted(r.path for r in decoders.nested_records(spark, df).collect())
    assert paths == ["$.swaps.operations[0]", "$.swaps.operations[0].legs[0]", "$.swaps.operations[1]"]
    cat = catalog(spark, [("sw", "s", "central_bank_liquidity_swaps", "ECB", True)])
    got = sorted((r.obs_date, r.value) for r in decoders.liquidity_swaps(spark, df, cat, AS_OF, 365).collect())
    assert got == [(D2, 10.0), (D3, 3.0)]


def test_records_below_150_levels(spark):
    body = {"date": "2024-01-02", "value": 7}
    for _ in range(150):
        body = {"a": [body]}
    df = responses_df(spark, [{"request_id": "s", "body": json.dumps(body)}, {"request_id": "s", "body": "{"}, {"request_id": "s", "body": '{"a": [{"b": 1, "b": 2}]}'}])
    rows = decoders.nested_records(spark, df).collect()
    assert max(r.depth for r in rows if r.response_id == 1) == 300
    assert [(r.path, r.record) for r in rows if r.response_id != 1] == [("$.a[0]", '{"b":2}')]


def test_swaps_of_one_day_and_two_catalog_rows(spark):
    body = {"x": [{"date": "2024-01-02", "value": i} for i in range(12)]}
    df = responses_df(spark, [{"request_id": "s", "dataset": "cbls", "body": json.dumps(body)}])
    cat = catalog(spark, [("one", "s", "cbls", "ALL", True), ("two", "s", "cbls", "", True)])
    assert decoders.liquidity_swaps(spark, df, cat, AS_OF, 365).groupBy("series_id").count().orderBy("series_id").collect() == [("one", 12), ("two", 12)]
    series, _ = decoders.load_series(spark, df, cat, resp.select_response(df), AS_OF, 365)
    assert sorted((r.series_id, r.value) for r in series.collect()) == [("one", 11.0), ("two", 11.0)]


def test_load_series_of_all_families(spark):
    """Invented bodies: a retry, a fallback, a repeated date and an unknown dataset."""
    fred = {"observations": [{"date": "2024-01-02", "value": "3.5"}, {"date": "2024-01-02", "value": "3.6"}, {"date": "2024-01-03", "value": "."}]}
    rates = {"refRates": [{"effectiveDate": "2024-01-02", "type": "SOFR", "percentRate": 5.4}]}
    swaps = {"x": [{"date": "2024-01-03", "value": 9}]}
    df = responses_df(
        spark,
        [
            {"request_id": "f", "dataset": "fred", "http_status": 503, "error_kind": "http", "body": json.dumps(rates)},
            {"request_id": "f", "dataset": "fred", "attempt": 2, "body": json.dumps(fred)},
            {"request_id": "r", "dataset": "rates", "http_status": 404, "error_kind": "http"},
            {"request_id": "r", "dataset": "rates", "source_rank": 2, "body": json.dumps(rates)},
            {"request_id": "o", "dataset": "rp", "body": json.dumps(REPO)},
            {"request_id": "s", "dataset": "cbls", "body": json.dumps(swaps)},
            {"request_id": "u", "dataset": "what", "body": "{}"},
        ],
    )
    cat = catalog(spark, [("hy", "f", "FRED ", "HY", True), ("sofr", "r", "rates", "SOFR", True), ("rrp", "o", "rp", "RRP_TOTAL", True), ("sw", "s", "cbls", "ALL", True), ("no", "u", "what", "", True)])
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    series, errors = decoders.load_series(spark, df, cat, resp.select_response(df), AS_OF, 365)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(None) == jobs_before
    assert sorted((r.series_id, r.obs_date, r.value) for r in series.collect()) == [("hy", D2, 3.6), ("rrp", D2, 1200.0), ("sofr", D2, 5.4), ("sw", D3, 9.0)]
    assert [r.response_id for r in errors.collect()] == [7]


def test_bodies_are_parsed_once(spark):
    """No filter on what a body holds parses it again, or before the catalog picks it."""
    df = responses_df(spark, [{"request_id": "f", "dataset": "fred", "body": "{}"}])
    series, _ = decoders.load_series(spark, df, catalog(spark, [("hy", "f", "fred", "HY", True)]), resp.select_response(df), AS_OF, 365)
    plan = series._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The three kinds of bodies that are parsed as a whole, and the records found in swap bodies.
    assert sum(line.count("parseJson(") for line in plan) == 4
    assert not [line for line in plan if "parseJson(" in line and "Filter" in line]


@pytest.mark.parametrize(
    "text,number",
    [("5.40", 5.4), ("-3", -3.0), (" 1,234.5 ", 1234.5), ("+7", 7.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0), ("9" * 400, None), ("1e999", None), ("NaN", None), (".", None), ("", None)],
)
def test_number_text(spark, text, number):
    from stress_signals.functions.json_fields import parse_number_text

    assert spark.range(1).select(parse_number_text(F.lit(text))).first()[0] == number


@pytest.mark.parametrize("text,date", [("2024-02-29T08:00Z", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2024-1-5", None), ("20240105", dt.date(2024, 1, 5)), ("2024", None)])
def test_date_text(spark, text, date):
    from stress_signals.functions.json_fields import parse_date_text

    assert spark.range(1).select(parse_date_text(F.lit(text))).first()[0] == date


def attempts(spark, dataset, statuses):
    rows = []
    for i, st in enumerate(statuses):
        kind = None if st == 200 else "http"
        rows.append(
            {"dataset": dataset, "request_id": "q", "http_status": st, "error_kind": kind, "attempt": i + 1,
             "fetched_at": LANDED + dt.timedelta(seconds=i), "body": "{}"}
        )
    return resp.select_response(responses_df(spark, rows)).first()


@pytest.mark.parametrize(
    "dataset,statuses,status,chosen",
    [
        ("fred", [503, 200], "ok", 2),
        ("fred", [400, 200], "failed", None),
        ("fred", [503] * 6, "empty", None),
        ("rates", [404, 200], "ok", 2),
        ("rates", [404, 500], "failed", None),
    ],
)
def test_select_response(spark, dataset, statuses, status, chosen):
    r = attempts(spark, dataset, statuses)
    assert (r.status, r.response_id, r.n_attempts) == (status, chosen, len(statuses))


def test_classify_and_ingest(spark):
    df = responses_df(
        spark,
        [
            {"http_status": 503, "error_kind": "http"},
            {"http_status": None, "error_kind": "url"},
            {"http_status": 200, "error_kind": "value", "error_message": "Service Unavailable now"},
            {"http_status": 404, "error_kind": "http"},
            {"http_status": 500, "error_kind": None},
            {"http_status": 200, "body": "[1]"},
            {"http_status": 200, "body": '{"a": 1}'},
        ],
    )
    got = {r.response_id: r.transient for r in resp.classify_fetch_errors(df).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False}
    st = {r.response_id: r.status for r in resp.ingest_landed_responses(df).collect()}
    assert st == {1: "error", 2: "error", 3: "error", 4: "error", 5: "error", 6: "malformed", 7: "ok"}


def test_field_coercion(spark):
    from stress_signals.functions.json_fields import coerce_date, coerce_float, first_present_key

    rec = {"a": " 1,234.5 ", "b": "None", "c": 0, "d": "20240105", "e": "2024-01-05T10:00Z", "f": "nan", "g": False, "h": "x"}
    df = spark.createDataFrame([(json.dumps(rec),)], "j string").select(F.parse_json("j").alias("v"))
    r = df.select(
        coerce_float(F.col("v"), "b", "f", "a").alias("x"),
        coerce_float(F.col("v"), "b", "c").alias("zero"),
        coerce_date(F.col("v"), "h", "d").alias("d1"),
        coerce_date(F.col("v"), "e").alias("d2"),
        first_present_key(F.col("v"), "g", "c", "missing", "h").alias("k"),
        first_present_key(F.col("v"), "g", "c").alias("k0"),
    ).first()
    assert r.x == 1234.5 and r.zero == 0.0
    assert r.d1 == dt.date(2024, 1, 5) and r.d2 == dt.date(2024, 1, 5)
    assert r.k == "X" and r.k0 == ""


def deep(levels: int) -> str:
    """Records within records, so many levels down."""
    return '{"swaps":[' + '{"type":"a","below":[' * levels + '{"type":"b"}' + "]}" * levels + "]}"


# Bodies made up to be hard to read: the records' keys, or the reason why there are none.
ODD_BODIES = [
    ('{"s":[{"type":"\\ud800"}]}', [], "body has half a surrogate pair"),
    ('{"s":[{"type":"a","date":"2026-12-01","value":1e999}]}', ["A"], None),
    (deep(350), ["A"] * 350 + ["B"], None),
    (deep(5000), [], "body is nested too deeply"),
    ('{"s":[{"type":' + "7" * 5000 + ',"date":"2026-12-01","value":2}]}', ["7" * 5000], None),
    ('{"s":[{"type":0.0,"series":1.50,"date":"2026-12-01","value":1.50}]}', ["1.50"], None),
    ('{"s":[{"type":"x","type":"y"}]}', ["Y"], None),
    ('{"s":[{"type":"x"}', [], "body is not valid JSON"),
    (None, [], "body is not valid JSON"),
]


def test_no_body_stops_the_search(spark):
    from stress_signals.sources.nested import unreadable_bodies

    df = responses_df(spark, [{"request_id": "q", "dataset": "cbls", "body": body} for body, _, _ in ODD_BODIES])
    catalog = spark.createDataFrame([("s", "q", "cbls", "ALL", True)], "series_id string, request_id string, dataset string, key string, enabled boolean")
    keys = {}
    for r in decoders.swap_keys(spark, df).collect():
        keys.setdefault(r.response_id, []).append(r.key)
    assert keys == {i + 1: expected for i, (_, expected, _) in enumerate(ODD_BODIES) if expected}
    assert {r.response_id: r.reason for r in unreadable_bodies(df).collect()} == {i + 1: reason for i, (_, _, reason) in enumerate(ODD_BODIES) if reason}
    assert decoders.nested_records(spark, df).where("record LIKE '%1.50%' OR record LIKE '%1e999%'").count() == 2
    found = decoders.liquidity_swaps(spark, df, catalog, dt.date(2026, 12, 31), 365).collect()
    assert {(r.response_id, r.value) for r in found} == {(5, 2.0), (6, 1.5)}


def test_repo_operations_by_hand(spark):
    """Sides, totals and marks of a made-up body."""
    body = {
        "repo": {"operations": [{"operationType": "Repo", "operationDate": "2026-12-01", "totalAmtAccepted": "1,000"}, {"operationType": "Reverse Repo", "operationDate": "2026-12-01", "amount": 5}, 7]},
        "reverseRepo": {"operations": [{"operationType": "reverse repo", "date": "2026-12-01", "amount": 2}, {"operationType": "REVERSE", "date": "2026-12-01", "amount": 3}, {"operationType": "Repo", "date": "2026-12-02", "amount": 9}]},
    }
    df = responses_df(spark, [{"dataset": " RP ", "request_id": "q", "body": json.dumps(body)}])
    day = dt.date(2026, 12, 1)
    found = {(r.side, r.source, r.pos, r.obs_date, r.amount) for r in decoders.repo_operations(df).collect()}
    assert found == {("repo", "repo", 0, day, 1000.0), ("reverse", "reverseRepo", 0, day, 2.0), ("reverse", "reverseRepo", 1, day, 3.0)}
    marks = {(r.source, r.pos): r.is_reverse for r in decoders.split_operation_type(df).collect()}
    assert marks == {("repo", 0): False, ("repo", 1): True, ("reverseRepo", 0): True, ("reverseRepo", 1): True, ("reverseRepo", 2): False}
    assert [tuple(r) for r in decoders.daily_totals(df).collect()] == [(1, day, 5.0, 2)]
