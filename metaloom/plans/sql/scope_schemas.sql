-- With no include or exclude, every table of a non-system schema.
SELECT table_catalog, table_schema, table_name, table_type
FROM src_tables
WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
