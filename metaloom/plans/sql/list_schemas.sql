-- Non-system (schema, catalog) pairs, once each.
SELECT DISTINCT schema_name, catalog_name
FROM src_schemata
WHERE schema_name IS NOT NULL AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
