-- SUCCESS or FAILED runs started from 2024-01-01 up to 2024-02-01, latest poll per (id, status).
WITH finished AS (
  SELECT id, status, started_at, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END AS started_ms, payload
  FROM workflow_runs
  WHERE status IN ('SUCCESS', 'FAILED') AND (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END) BETWEEN 1704067200000 AND 1706745600000
  QUALIFY row_number() OVER (PARTITION BY id, status ORDER BY polled_at DESC, started_at DESC,
                             payload DESC) = 1
)
SELECT id, status, started_at, started_ms, payload FROM finished
