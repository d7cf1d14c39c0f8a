-- Per table: latest update, latest receipt, distinct (update, source) events.
SELECT qualified_name, max(update_time) AS last_update_time, max(received_at) AS last_received_at,
       CAST(count(DISTINCT (update_time, source)) AS BIGINT) AS events
FROM table_updates GROUP BY qualified_name
