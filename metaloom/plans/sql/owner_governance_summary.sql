-- Per owner: distinct assets owned, undocumented ones, stale tables.
WITH per AS (
  SELECT unnest(list_distinct(list_filter(owner_users, lambda x: x IS NOT NULL))) AS owner, guid,
         type_name IN ('Table', 'View', 'Database') AND NOT regexp_matches(coalesce(description, ''), '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AND NOT regexp_matches(coalesce(user_description, ''), '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS undoc,
         type_name = 'Table' AND update_time IS NOT NULL AND update_time <> 0
           AND update_time < 1704153600000 AS stale
  FROM catalog_assets
)
SELECT owner, CAST(count(DISTINCT guid) AS BIGINT) AS owned_assets,
       CAST(count(DISTINCT guid) FILTER (WHERE undoc) AS BIGINT) AS undocumented,
       CAST(count(DISTINCT guid) FILTER (WHERE stale) AS BIGINT) AS stale_tables
FROM per GROUP BY owner
