-- Column entities with qualified names and parent names.
SELECT 'COLUMN' AS type_name,
       'default/mysql/1704067200' || '/' || table_catalog || '/' || table_schema || '/' || table_name
         || '/' || column_name AS qualified_name,
       column_name AS name, 'default/mysql/1704067200' AS connection_qualified_name,
       'default' AS tenant_id, 'mysql' AS connector_name, table_catalog AS database_name,
       table_schema AS schema_name, table_name, coalesce(is_nullable = 'YES', false) AS is_nullable,
       data_type, ordinal_position AS ord,
       CASE WHEN contains(extra, 'auto_increment') THEN 'YES' ELSE 'NO' END AS is_autoincrement,
       'ACTIVE' AS status
FROM src_columns
WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
