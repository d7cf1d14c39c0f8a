-- WARNING notices of stale tables naming the real update and the check date.
SELECT guid, qualified_name, name, 'WARNING' AS announcement_type,
       'Stale Data Detected' AS announcement_title,
       'This table contains stale data. Last updated: ' || strftime(epoch_ms(update_time), '%Y-%m-%dT%H:%M:%SZ')
         || '. Data freshness check performed on 2024-02-01T00:00:00Z.' AS announcement_message
FROM catalog_assets
WHERE type_name = 'Table' AND update_time IS NOT NULL AND update_time <> 0
  AND update_time < 1704153600000
