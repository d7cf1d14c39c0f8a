-- Database entities named after non-system schemas.
SELECT 'DATABASE' AS type_name, 'default/mysql/1704067200' || '/' || database_name AS qualified_name,
       database_name AS name, 'default/mysql/1704067200' AS connection_qualified_name,
       'default' AS tenant_id, 'mysql' AS connector_name, 'ACTIVE' AS status
FROM (SELECT DISTINCT schema_name AS database_name FROM src_schemata
      WHERE schema_name IS NOT NULL AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys'))
