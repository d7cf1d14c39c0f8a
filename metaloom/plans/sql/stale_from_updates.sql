-- Tables whose latest update is before 2024-01-02T00:00:00Z, with whole days stale at 2024-02-01.
SELECT qualified_name, last_update_time,
       CAST(floor((1706745600000000 - epoch_us(last_update_time)) / 86400000000) AS BIGINT) AS days_stale
FROM (SELECT qualified_name, max(update_time) AS last_update_time FROM table_updates GROUP BY qualified_name)
WHERE epoch_us(last_update_time) < 1704153600000000
