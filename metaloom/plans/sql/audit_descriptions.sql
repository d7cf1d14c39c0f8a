-- The reminder outbox: one row per owner with undocumented assets and per recipient.
WITH owned AS (
  SELECT owner, guid, qualified_name, name, type_name, description, user_description
  FROM (SELECT *, unnest(list_distinct(list_filter(owner_users, lambda x: x IS NOT NULL))) AS owner
        FROM catalog_assets WHERE type_name IN ('Table', 'View', 'Database'))
), missing AS (
  SELECT owner, guid, qualified_name, name, type_name FROM owned
  WHERE NOT regexp_matches(coalesce(description, ''), '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AND NOT regexp_matches(coalesce(user_description, ''), '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
), fanned AS (
  SELECT owner, CAST(i AS BIGINT) AS position, items[i] AS recipient, false AS rejected
  FROM (SELECT owner, list_filter(list_transform(string_split(recipients, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS items FROM recipient_routes) r, range(1, len(items) + 1) t(i)
  UNION ALL
  SELECT owner, NULL, NULL, true FROM recipient_routes WHERE coalesce(len(list_filter(list_transform(string_split(recipients, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '')), 0) = 0
),
counts AS (SELECT owner, CAST(count(*) AS BIGINT) AS reminder_count FROM missing GROUP BY owner),
names AS (SELECT username, CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN regexp_replace(concat_ws(' ', first_name, last_name), '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS full_name FROM catalog_users)
SELECT c.owner, f.recipient, c.reminder_count, coalesce(n.full_name, c.owner) AS greeting_name,
       f.recipient IS NULL AS rejected
FROM counts c
LEFT JOIN names n ON n.username = c.owner
LEFT JOIN fanned f ON f.owner = c.owner
