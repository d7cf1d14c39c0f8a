-- Finished runs whose first poll came more than 24 hours after their start.
WITH first AS (SELECT id, min(polled_at) AS first_polled_at FROM workflow_runs GROUP BY id),
fin AS (
  SELECT id, started_at FROM workflow_runs
  WHERE status IN ('SUCCESS', 'FAILED') AND (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(started_at AS TIMESTAMPTZ)) END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, started_at DESC) = 1
)
SELECT f.id, f.started_at, p.first_polled_at,
       epoch_ms(p.first_polled_at) - epoch_ms(CAST(f.started_at AS TIMESTAMPTZ)) AS lag_ms
FROM fin f JOIN first p ON p.id = f.id
WHERE epoch_ms(p.first_polled_at) - epoch_ms(CAST(f.started_at AS TIMESTAMPTZ)) > 86400000
