-- Per run id: the latest poll's status and start; non-RUNNING wins ties.
WITH latest AS (
  SELECT id, status, started_at, payload, count(*) OVER (PARTITION BY id) AS times_polled
  FROM workflow_runs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, (status <> 'RUNNING') DESC,
                             status DESC, started_at DESC, payload DESC) = 1
)
SELECT id, status, started_at, CAST(times_polled AS BIGINT) AS times_polled FROM latest
