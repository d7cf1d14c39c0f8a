-- Non-system schemas with their table and view counts; null counts without tables.
WITH counts AS (
  SELECT table_catalog, table_schema,
         count(*) FILTER (WHERE table_type = 'BASE TABLE') AS table_count,
         count(*) FILTER (WHERE table_type = 'VIEW') AS view_count
  FROM src_tables
  GROUP BY table_catalog, table_schema
)
SELECT s.catalog_name, s.schema_name, s.default_character_set_name, s.default_collation_name,
       s.sql_path, s.default_encryption,
       CAST(c.table_count AS BIGINT) AS table_count, CAST(c.view_count AS BIGINT) AS view_count
FROM src_schemata s
LEFT JOIN counts c ON c.table_catalog = s.catalog_name AND c.table_schema = s.schema_name
WHERE s.schema_name IS NOT NULL AND s.schema_name NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
