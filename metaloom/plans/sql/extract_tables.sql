-- Non-system tables with TABLE for BASE TABLE and a partitioned flag.
WITH parts AS (
  SELECT table_catalog, table_schema, table_name, bool_or(partition_name IS NOT NULL) AS is_partition
  FROM src_partitions
  GROUP BY table_catalog, table_schema, table_name
)
SELECT t.table_catalog, t.table_schema, t.table_name,
       CASE WHEN t.table_type = 'BASE TABLE' THEN 'TABLE' ELSE t.table_type END AS table_type,
       coalesce(p.is_partition, false) AS is_partition
FROM src_tables t
LEFT JOIN parts p
  ON p.table_catalog = t.table_catalog AND p.table_schema = t.table_schema AND p.table_name = t.table_name
WHERE t.table_schema IS NOT NULL AND t.table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
