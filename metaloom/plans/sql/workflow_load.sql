-- Per task queue and UTC hour: active runs, most at once, and their active time.
WITH latest AS (
  SELECT id, status, start_ms, payload
  FROM (SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END AS start_ms FROM workflow_runs)
  WHERE status IN ('SUCCESS', 'FAILED') AND start_ms IS NOT NULL AND json_type(payload, '$.taskQueue') = 'VARCHAR'
    AND json_type(payload, '$.durationMs') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(payload, '$.durationMs') AS BIGINT) > 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, status DESC, started_at DESC, payload DESC) = 1
), active AS (
  SELECT json_extract_string(payload, '$.taskQueue') AS task_queue, start_ms,
         start_ms + CAST(json_extract(payload, '$.durationMs') AS BIGINT) AS end_ms
  FROM latest
), hours AS (
  SELECT task_queue, hour, greatest(start_ms, hour * 3600000) AS begins, least(end_ms, (hour + 1) * 3600000) AS ends
  FROM (SELECT *, unnest(range(start_ms // 3600000, (end_ms - 1) // 3600000 + 1)) AS hour FROM active)
), peaks AS (
  SELECT a.task_queue, a.hour, a.begins, count(*) AS at_once
  FROM (SELECT DISTINCT task_queue, hour, begins FROM hours) a
  JOIN hours b ON a.task_queue = b.task_queue AND a.hour = b.hour AND b.begins <= a.begins AND b.ends > a.begins
  GROUP BY a.task_queue, a.hour, a.begins
)
SELECT task_queue, make_timestamptz(hour * 3600000000) AS hour, count(*) AS runs,
       (SELECT max(at_once) FROM peaks p WHERE p.task_queue = h.task_queue AND p.hour = h.hour) AS peak_runs,
       CAST(sum(ends - begins) AS BIGINT) AS busy_ms
FROM hours h GROUP BY task_queue, h.hour
