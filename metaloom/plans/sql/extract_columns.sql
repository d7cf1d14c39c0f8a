-- Non-system columns with an autoincrement flag, by schema, table and position.
SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, is_nullable, data_type,
       CASE WHEN contains(extra, 'auto_increment') THEN 'YES' ELSE 'NO' END AS is_autoincrement
FROM src_columns
WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
ORDER BY table_schema, table_name, ordinal_position
