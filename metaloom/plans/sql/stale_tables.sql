-- Tables updated before 2024-01-02T00:00:00Z (30 days before 2024-02-01), null and 0 skipped.
SELECT guid, qualified_name, name, update_time, '2024-01-02T00:00:00Z' AS stale_since,
       CAST((1706745600000 - update_time) // 86400000 AS BIGINT) AS days_stale
FROM catalog_assets
WHERE type_name = 'Table' AND update_time IS NOT NULL AND update_time <> 0
  AND update_time < 1704153600000
