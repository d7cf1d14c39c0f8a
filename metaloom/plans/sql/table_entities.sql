-- Table entities typed by their extracted table type.
WITH parts AS (
  SELECT table_catalog, table_schema, table_name, bool_or(partition_name IS NOT NULL) AS is_partition
  FROM src_partitions
  GROUP BY table_catalog, table_schema, table_name
)
SELECT CASE WHEN t.table_type = 'BASE TABLE' THEN 'TABLE' ELSE t.table_type END AS type_name,
       'default/mysql/1704067200' || '/' || t.table_catalog || '/' || t.table_schema || '/' || t.table_name
         AS qualified_name,
       t.table_name AS name, 'default/mysql/1704067200' AS connection_qualified_name,
       'default' AS tenant_id, 'mysql' AS connector_name, t.table_catalog AS database_name,
       t.table_schema AS schema_name, coalesce(p.is_partition, false) AS is_partitioned, 'ACTIVE' AS status
FROM src_tables t
LEFT JOIN parts p
  ON p.table_catalog = t.table_catalog AND p.table_schema = t.table_schema AND p.table_name = t.table_name
WHERE t.table_schema IS NOT NULL AND t.table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
