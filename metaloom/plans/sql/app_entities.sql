-- App entities of every live app (no selection).
SELECT 'APP' AS type_name, 'default/planning/1704153600' || '/' || guid AS qualified_name, name, guid AS source_id,
       regexp_replace(regexp_replace(substring(description, 1, 100000), '<[^>]+>', '', 'g'), '[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS description, 'default/planning/1704153600' AS connection_qualified_name, 'default' AS tenant_id,
       'ACTIVE' AS status
FROM rest_apps WHERE deletedAt IS NULL
