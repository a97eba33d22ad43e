"""Reference SQL (DuckDB dialect) for the FRED decoder, over ``api_responses``."""

_FRED_ELEMENTS = r"""WITH r AS (
  SELECT response_id, entity_id, body FROM api_responses
  WHERE http_status = 200 AND lower(trim(dataset)) = 'fred' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
ok AS (
  SELECT * FROM r
  WHERE coalesce(json_type(json_extract(body, '$.error_code')), 'NULL') = 'NULL'
    AND json_type(json_extract(body, '$.observations')) = 'ARRAY'
),
el AS (
  SELECT response_id, entity_id, CAST(i AS INTEGER) AS pos, json_extract(body, '$.observations[' || i || ']') AS e
  FROM ok, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.observations') AS BIGINT))) AS i)
),
has AS (
  SELECT response_id, bool_or(json_extract(e, '$.date') IS NOT NULL) AS has_date,
         bool_or(json_extract(e, '$.value') IS NOT NULL) AS has_value
  FROM el GROUP BY 1
),
parsed AS (
  SELECT el.response_id, el.entity_id, el.pos,
    json_extract_string(e, '$.date') AS d_raw,
    replace(trim(json_extract_string(e, '$.value'), ' ' || chr(9) || chr(10) || chr(13)), ',', '') AS v_raw,
    json_type(json_extract(e, '$.value')) AS v_type
  FROM el JOIN has USING (response_id) WHERE has_date AND has_value
)
SELECT response_id, entity_id, pos,
  coalesce(
    CASE WHEN regexp_matches(substr(d_raw, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(d_raw, 1, 10) AS DATE) END,
    CASE WHEN regexp_matches(d_raw, '^[0-9]{8}$') THEN TRY_CAST(strptime(d_raw, '%Y%m%d') AS DATE) END) AS obs_date,
  CASE WHEN v_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND regexp_matches(v_raw, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(v_raw AS DOUBLE) END AS value
FROM parsed
"""

FRED_OBSERVATIONS = (
    "SELECT response_id, entity_id, pos, obs_date, value FROM (" + _FRED_ELEMENTS + ") "
    "WHERE obs_date IS NOT NULL AND value IS NOT NULL AND isfinite(value)"
)


def _date(e: str, a: str) -> str:
    """SQL for the date alias rule on field ``a`` of record ``e``."""
    raw = f"json_extract_string({e}, '$.{a}')"
    return (f"coalesce(CASE WHEN regexp_matches(substr({raw}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST(substr({raw}, 1, 10) AS DATE) END, "
            f"CASE WHEN regexp_matches({raw}, '^[0-9]{{8}}$') THEN TRY_CAST(strptime({raw}, '%Y%m%d') AS DATE) END)")

def _num(e: str, a: str) -> str:
    """SQL for the number alias rule on field ``a`` of record ``e``."""
    t = f"json_type(json_extract({e}, '$.{a}'))"
    raw = f"replace(trim(json_extract_string({e}, '$.{a}'), ' ' || chr(9) || chr(10) || chr(13)), ',', '')"
    return (f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND "
            f"regexp_matches({raw}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite(TRY_CAST({raw} AS DOUBLE)) THEN TRY_CAST({raw} AS DOUBLE) END")

RATE_DATES = ("effectiveDate", "date")
RATE_VALUES = ("percentRate", "value", "index", "average30day", "average90day", "average180day")
REFERENCE_RATES = f"""WITH cat AS (
  SELECT request_id, series_id, upper(trim(key)) AS target FROM series_catalog
  WHERE lower(trim(dataset)) IN ('reference_rates', 'rates')
),
r AS (
  SELECT a.response_id, a.entity_id, a.body, c.series_id, c.target
  FROM api_responses a JOIN cat c USING (request_id)
  WHERE json_valid(a.body) AND json_type(json_extract(a.body, '$.refRates')) = 'ARRAY'
),
el AS (
  SELECT response_id, entity_id, series_id, target, CAST(i AS INTEGER) AS pos,
    json_extract(body, '$.refRates[' || i || ']') AS e
  FROM r, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.refRates') AS BIGINT))) AS i)
),
typed AS (
  SELECT *, json_extract_string(e, '$.type') AS t FROM el WHERE json_type(e) = 'OBJECT'
)
SELECT response_id, entity_id, pos, obs_date, value, series_id FROM (
  SELECT response_id, entity_id, pos, series_id,
    coalesce({", ".join(_date("e", a) for a in RATE_DATES)}) AS obs_date,
    coalesce({", ".join(_num("e", a) for a in RATE_VALUES)}) AS value
  FROM typed
  WHERE t IS NOT NULL AND t <> '' AND (target IN ('', 'ALL') OR upper(t) = target)
)
WHERE obs_date IS NOT NULL AND value IS NOT NULL
  AND obs_date BETWEEN DATE '2026-12-31' - INTERVAL 365 DAY AND DATE '2026-12-31'
"""
