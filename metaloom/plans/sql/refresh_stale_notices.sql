-- Stale-table notices to set or to clear, by the latest update that assets and events give.
WITH latest AS (
  SELECT qualified_name, max(t) AS last_update_time FROM (
    SELECT qualified_name, to_timestamp(update_time / 1000.0) AS t FROM catalog_assets
    WHERE type_name = 'Table' AND update_time <> 0
    UNION ALL
    SELECT qualified_name, CAST(update_time AS TIMESTAMPTZ) FROM table_updates WHERE epoch_us(update_time) <> 0)
  GROUP BY qualified_name
), judged AS (
  SELECT a.guid, a.qualified_name, l.last_update_time, l.last_update_time < TIMESTAMPTZ '2024-01-02 00:00:00+00' AS stale,
         coalesce(announcement_type = 'WARNING' AND announcement_title = 'Stale Data Detected', false) AS noticed
  FROM catalog_assets a JOIN latest l ON a.qualified_name = l.qualified_name
  WHERE a.type_name = 'Table' AND l.last_update_time IS NOT NULL
)
SELECT guid, qualified_name, CASE WHEN stale THEN 'SET' ELSE 'CLEAR' END AS action, last_update_time,
       CASE WHEN stale THEN 'This table contains stale data. Last updated: '
         || strftime(last_update_time, '%Y-%m-%dT%H:%M:%SZ')
         || '. Data freshness check performed on 2024-02-01T00:00:00Z.' END AS announcement_message
FROM judged WHERE stale <> noticed
