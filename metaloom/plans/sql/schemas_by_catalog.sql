-- Sorted distinct non-system schema names per catalog.
SELECT catalog_name, list_sort(list_distinct(list(schema_name))) AS schemas
FROM src_schemata
WHERE schema_name IS NOT NULL AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
GROUP BY catalog_name
