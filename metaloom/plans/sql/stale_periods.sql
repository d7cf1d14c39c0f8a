-- Gaps of more than 30 days between consecutive distinct updates of a table.
SELECT qualified_name, update_time AS last_update_time, next_update_time,
       update_time + INTERVAL 720 HOURS AS stale_from,
       CAST(floor((epoch_us(next_update_time) - epoch_us(update_time)) / 86400000000) AS BIGINT) AS days_stale
FROM (SELECT *, lead(update_time) OVER (PARTITION BY qualified_name ORDER BY update_time) AS next_update_time
      FROM (SELECT DISTINCT qualified_name, update_time FROM table_updates WHERE update_time IS NOT NULL))
WHERE epoch_us(next_update_time) - epoch_us(update_time) > 30 * 86400000000
