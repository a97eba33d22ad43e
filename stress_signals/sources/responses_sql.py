"""Reference SQL (DuckDB dialect) for the response-log queries.

Each constant is a complete query over ``api_responses`` registered as a view.
"""

_FAILED = "(error_kind IS NOT NULL OR http_status IS DISTINCT FROM 200)"
_TRANSIENT = """coalesce(
    (error_kind = 'http' AND http_status IN (429, 500, 502, 503, 504))
    OR error_kind = 'url'
    OR (error_kind = 'value' AND (
        contains(lower(coalesce(error_message, '')), 'internal server error')
        OR contains(lower(coalesce(error_message, '')), 'bad gateway')
        OR contains(lower(coalesce(error_message, '')), 'service unavailable')
        OR contains(lower(coalesce(error_message, '')), 'gateway timeout')
        OR contains(lower(coalesce(error_message, '')), 'temporarily unavailable')
        OR contains(lower(coalesce(error_message, '')), 'too many requests'))), false)"""

CLASSIFY_FETCH_ERRORS = f"""SELECT response_id, entity_id, {_TRANSIENT} AS transient
FROM api_responses WHERE {_FAILED}"""

SELECT_RESPONSE = f"""WITH a AS (
  SELECT *, CAST(fetched_at AS DATE) AS fetch_date,
    (http_status = 200 AND error_kind IS NULL) AS ok,
    {_FAILED} AND NOT {_TRANSIENT} AS fatal,
    lower(trim(dataset)) = 'fred' AS fred,
    row_number() OVER (PARTITION BY entity_id, request_id, CAST(fetched_at AS DATE)
                       ORDER BY source_rank, attempt, fetched_at, response_id) AS k
  FROM api_responses
),
f AS (
  SELECT entity_id, request_id, fetch_date,
    min(k) FILTER (WHERE ok) AS first_ok,
    min(k) FILTER (WHERE fatal) AS first_fatal,
    bool_or(fred) AS fred,
    count(*) AS n_attempts
  FROM a GROUP BY 1, 2, 3
),
s AS (
  SELECT *, CASE
      WHEN fred THEN CASE WHEN first_ok IS NOT NULL AND (first_fatal IS NULL OR first_ok < first_fatal) THEN 'ok'
                          WHEN first_fatal IS NOT NULL THEN 'failed' ELSE 'empty' END
      WHEN first_ok IS NOT NULL THEN 'ok' ELSE 'failed' END AS status
  FROM f
)
SELECT s.entity_id, s.request_id, s.fetch_date, s.status,
  CASE WHEN s.status = 'ok' THEN a.response_id END AS response_id,
  CASE WHEN s.status = 'ok' THEN a.source_rank END AS source_rank,
  CAST(s.n_attempts AS BIGINT) AS n_attempts
FROM s LEFT JOIN a ON a.entity_id = s.entity_id AND a.request_id = s.request_id
  AND a.fetch_date = s.fetch_date AND a.k = s.first_ok"""

FETCH_HEALTH = f"""WITH sel AS ({SELECT_RESPONSE})
SELECT request_id, fetch_date,
  count(*) AS n_fetches,
  count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'empty') AS n_empty,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  count(*) FILTER (WHERE status = 'ok' AND source_rank > 1) AS n_fallback,
  count(*) FILTER (WHERE n_attempts > 1) AS n_retried
FROM sel GROUP BY 1, 2"""
