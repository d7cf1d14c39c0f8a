-- One row per route and kept recipient, or one reject row for an empty list.
WITH fanned AS (
  SELECT owner, CAST(i AS BIGINT) AS position, items[i] AS recipient, false AS rejected
  FROM (SELECT owner, list_filter(list_transform(string_split(recipients, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS items FROM recipient_routes) r, range(1, len(items) + 1) t(i)
  UNION ALL
  SELECT owner, NULL, NULL, true FROM recipient_routes WHERE coalesce(len(list_filter(list_transform(string_split(recipients, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '')), 0) = 0
)
SELECT owner, position, recipient, rejected FROM fanned
