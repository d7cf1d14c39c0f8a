-- Per owner with undocumented assets: count, greeting and reminder header.
WITH owned AS (
  SELECT owner, guid, qualified_name, name, type_name, description, user_description
  FROM (SELECT *, unnest(list_distinct(list_filter(owner_users, lambda x: x IS NOT NULL))) AS owner
        FROM catalog_assets WHERE type_name IN ('Table', 'View', 'Database'))
), missing AS (
  SELECT owner, guid, qualified_name, name, type_name FROM owned
  WHERE NOT regexp_matches(coalesce(description, ''), '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AND NOT regexp_matches(coalesce(user_description, ''), '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
),
counts AS (SELECT owner, CAST(count(*) AS BIGINT) AS asset_count FROM missing GROUP BY owner),
names AS (SELECT username, CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN regexp_replace(concat_ws(' ', first_name, last_name), '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS full_name FROM catalog_users)
SELECT c.owner, c.asset_count, coalesce(n.full_name, c.owner) AS greeting_name,
       'Hello ' || coalesce(n.full_name, c.owner) || '! ' || chr(128075) || chr(10) || chr(10)
         || 'I noticed that ' || c.asset_count || ' of your assets are missing a description.' AS header
FROM counts c LEFT JOIN names n ON n.username = c.owner
