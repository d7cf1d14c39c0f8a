-- Each unbroken series of failed runs of a workflow, and the success that ended it.
WITH latest AS (
  SELECT id, status, start_ms, payload
  FROM (SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END AS start_ms FROM workflow_runs)
  WHERE status IN ('SUCCESS', 'FAILED') AND start_ms IS NOT NULL AND json_type(payload, '$.workflowId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, status DESC, started_at DESC, payload DESC) = 1
), ordered AS (
  SELECT json_extract_string(payload, '$.workflowId') AS workflow_id, id, status, start_ms,
         count(*) FILTER (WHERE status = 'SUCCESS') OVER (
           PARTITION BY json_extract_string(payload, '$.workflowId') ORDER BY start_ms, id) AS series
  FROM latest
), series AS (
  SELECT workflow_id, series, min(start_ms) FILTER (WHERE status = 'SUCCESS') AS success_ms,
         arg_min(id, (start_ms, id)) FILTER (WHERE status = 'FAILED') AS first_run_id,
         min(start_ms) FILTER (WHERE status = 'FAILED') AS first_ms, max(start_ms) FILTER (WHERE status = 'FAILED') AS last_ms,
         count(*) FILTER (WHERE status = 'FAILED') AS failed_runs
  FROM ordered GROUP BY workflow_id, series
), ended AS (
  SELECT *, lead(success_ms) OVER (PARTITION BY workflow_id ORDER BY series) AS recovered_ms FROM series
)
SELECT workflow_id, first_run_id, make_timestamptz(first_ms * 1000) AS first_failed_at,
       make_timestamptz(last_ms * 1000) AS last_failed_at, failed_runs, make_timestamptz(recovered_ms * 1000) AS recovered_at
FROM ended WHERE failed_runs > 0
