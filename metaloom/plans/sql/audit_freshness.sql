-- Totals of a full freshness audit at 2024-02-01 with a 30-day threshold.
WITH t AS (
  SELECT qualified_name,
         update_time IS NOT NULL AND update_time <> 0 AND update_time < 1704153600000 AS stale
  FROM catalog_assets WHERE type_name = 'Table'
), tagged AS (SELECT DISTINCT qualified_name FROM catalog_assets)
SELECT CAST(count(*) AS BIGINT) AS tables_read,
       CAST(count(*) FILTER (WHERE stale) AS BIGINT) AS stale_tables,
       CAST(count(*) FILTER (WHERE stale AND qualified_name IN (SELECT qualified_name FROM tagged)) AS BIGINT)
         AS tagged_count,
       CAST(count(*) FILTER (WHERE stale AND qualified_name NOT IN (SELECT qualified_name FROM tagged)) AS BIGINT)
         AS failed_count
FROM t
