-- Stored archive entries with the poll each came from: the latest poll per run and status.
WITH finished AS (
  SELECT id, status, started_at, polled_at
  FROM workflow_runs
  WHERE status IN ('SUCCESS', 'FAILED') AND (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END) BETWEEN 1704067200000 AND 1706745600000
  QUALIFY row_number() OVER (PARTITION BY id, status ORDER BY polled_at DESC, started_at DESC,
                             payload DESC) = 1
)
SELECT id, CASE WHEN status = 'SUCCESS' THEN 'SUCCESS' ELSE 'FAILED' END AS folder_status,
       substring(started_at, 1, 10) AS run_date, started_at, polled_at
FROM finished
