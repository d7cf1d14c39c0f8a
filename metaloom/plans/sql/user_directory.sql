-- The first 100 users by first name (nulls last), then username.
SELECT username, email, CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN regexp_replace(concat_ws(' ', first_name, last_name), '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS display_name
FROM catalog_users
ORDER BY first_name ASC NULLS LAST, username ASC
LIMIT 100
