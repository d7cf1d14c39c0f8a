-- Every entity of a relational crawl with default arguments, in one flat shape.
WITH counts AS (
  SELECT table_catalog, table_schema,
         count(*) FILTER (WHERE table_type = 'BASE TABLE') AS table_count,
         count(*) FILTER (WHERE table_type = 'VIEW') AS view_count
  FROM src_tables GROUP BY table_catalog, table_schema
), parts AS (
  SELECT table_catalog, table_schema, table_name, bool_or(partition_name IS NOT NULL) AS is_partition
  FROM src_partitions GROUP BY table_catalog, table_schema, table_name
)
SELECT 'DATABASE' AS type_name, 'default/mysql/1704067200' || '/' || database_name AS qualified_name, database_name AS name,
       'default/mysql/1704067200' AS connection_qualified_name, NULL::VARCHAR AS database_name, NULL::VARCHAR AS schema_name,
       NULL::VARCHAR AS table_name, NULL::BIGINT AS table_count, NULL::BIGINT AS view_count,
       NULL::BOOLEAN AS is_partitioned, NULL::BOOLEAN AS is_nullable, NULL::VARCHAR AS data_type,
       NULL::BIGINT AS ordinal, NULL::VARCHAR AS is_autoincrement, 'ACTIVE' AS status
FROM (SELECT DISTINCT schema_name AS database_name FROM src_schemata
      WHERE schema_name IS NOT NULL AND schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys'))
UNION ALL
SELECT 'SCHEMA', 'default/mysql/1704067200' || '/' || s.catalog_name || '/' || s.schema_name, s.schema_name, 'default/mysql/1704067200',
       s.catalog_name, NULL, NULL, CAST(c.table_count AS BIGINT), CAST(c.view_count AS BIGINT),
       NULL, NULL, NULL, NULL, NULL, 'ACTIVE'
FROM src_schemata s
LEFT JOIN counts c ON c.table_catalog = s.catalog_name AND c.table_schema = s.schema_name
WHERE s.schema_name IS NOT NULL AND s.schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
UNION ALL
SELECT CASE WHEN t.table_type = 'BASE TABLE' THEN 'TABLE' ELSE t.table_type END,
       'default/mysql/1704067200' || '/' || t.table_catalog || '/' || t.table_schema || '/' || t.table_name, t.table_name, 'default/mysql/1704067200',
       t.table_catalog, t.table_schema, NULL, NULL, NULL, coalesce(p.is_partition, false),
       NULL, NULL, NULL, NULL, 'ACTIVE'
FROM src_tables t
LEFT JOIN parts p
  ON p.table_catalog = t.table_catalog AND p.table_schema = t.table_schema AND p.table_name = t.table_name
WHERE t.table_schema IS NOT NULL AND t.table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
UNION ALL
SELECT 'COLUMN', 'default/mysql/1704067200' || '/' || table_catalog || '/' || table_schema || '/' || table_name || '/' || column_name,
       column_name, 'default/mysql/1704067200', table_catalog, table_schema, table_name, NULL, NULL, NULL,
       coalesce(is_nullable = 'YES', false), data_type, ordinal_position,
       CASE WHEN contains(extra, 'auto_increment') THEN 'YES' ELSE 'NO' END, 'ACTIVE'
FROM src_columns
WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
