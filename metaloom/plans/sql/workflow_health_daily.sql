-- Per UTC start date and workflow type: runs by latest status, retries and durations.
WITH latest AS (
  SELECT id, status, started_at, payload FROM workflow_runs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, (status <> 'RUNNING') DESC,
                             status DESC, started_at DESC, payload DESC) = 1
), facts AS (
  SELECT strftime(epoch_ms((CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END)), '%Y-%m-%d') AS run_date,
         json_extract_string(payload, '$.workflowType') AS workflow_type,
         upper(status) AS status,
         TRY_CAST(json_extract_string(payload, '$.durationMs') AS BIGINT) AS duration,
         TRY_CAST(json_extract_string(payload, '$.attempt') AS BIGINT) AS attempt
  FROM latest WHERE (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END) IS NOT NULL
)
SELECT run_date, workflow_type, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
       CAST(count(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILED', 'RUNNING')) AS BIGINT) AS stopped,
       CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS retried,
       CAST(sum(duration) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS BIGINT) AS total_duration_ms,
       max(duration) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS max_duration_ms
FROM facts GROUP BY run_date, workflow_type
