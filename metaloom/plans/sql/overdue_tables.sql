-- Tables silent for more than three times the median gap between their updates, on 2024-02-01.
WITH times AS (
  SELECT DISTINCT qualified_name, epoch_us(update_time) AS moment FROM table_updates WHERE epoch_us(update_time) <= 1706745600000000
), gaps AS (
  SELECT qualified_name, moment, lead(moment) OVER (PARTITION BY qualified_name ORDER BY moment) - moment AS gap FROM times
), rhythm AS (
  SELECT qualified_name, max(moment) AS last, count(*) AS updates, median(gap) / 1000 AS usual_gap_ms,
         (1706745600000000 - max(moment)) / 1000 AS silent_ms
  FROM gaps GROUP BY qualified_name HAVING count(*) >= 5
)
SELECT qualified_name, make_timestamptz(last) AS last_update_time, updates, usual_gap_ms, silent_ms
FROM rhythm WHERE silent_ms > 3 * usual_gap_ms
