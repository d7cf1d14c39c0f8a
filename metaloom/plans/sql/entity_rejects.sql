-- Column rows whose qualified name would be null.
SELECT table_catalog, table_schema, table_name, column_name, 'null qualified name' AS reason
FROM src_columns
WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
  AND ('default/mysql/1704067200' || '/' || table_catalog || '/' || table_schema || '/' || table_name
       || '/' || column_name) IS NULL
