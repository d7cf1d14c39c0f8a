-- Runs per UTC start date and upper-cased latest status.
WITH latest AS (
  SELECT id, status, started_at, payload, count(*) OVER (PARTITION BY id) AS times_polled
  FROM workflow_runs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, (status <> 'RUNNING') DESC,
                             status DESC, started_at DESC, payload DESC) = 1
)
SELECT strftime(epoch_ms((CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END)), '%Y-%m-%d') AS run_date, upper(status) AS status,
       CAST(count(DISTINCT id) AS BIGINT) AS runs
FROM latest
WHERE (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END) IS NOT NULL
GROUP BY 1, 2
