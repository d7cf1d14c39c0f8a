-- Every non-system schema name, once.
SELECT DISTINCT schema_name AS database_name
FROM src_schemata
WHERE schema_name IS NOT NULL AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
