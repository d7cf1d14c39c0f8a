-- Schema entities with table and view counts.
WITH counts AS (
  SELECT table_catalog, table_schema,
         count(*) FILTER (WHERE table_type = 'BASE TABLE') AS table_count,
         count(*) FILTER (WHERE table_type = 'VIEW') AS view_count
  FROM src_tables
  GROUP BY table_catalog, table_schema
)
SELECT 'SCHEMA' AS type_name,
       'default/mysql/1704067200' || '/' || s.catalog_name || '/' || s.schema_name AS qualified_name,
       s.schema_name AS name, 'default/mysql/1704067200' AS connection_qualified_name,
       'default' AS tenant_id, 'mysql' AS connector_name, s.catalog_name AS database_name,
       CAST(c.table_count AS BIGINT) AS table_count, CAST(c.view_count AS BIGINT) AS view_count,
       'ACTIVE' AS status
FROM src_schemata s
LEFT JOIN counts c ON c.table_catalog = s.catalog_name AND c.table_schema = s.schema_name
WHERE s.schema_name IS NOT NULL AND s.schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
