-- Base tables and views per (catalog, schema), system schemas included.
SELECT table_catalog, table_schema,
       CAST(count(*) FILTER (WHERE table_type = 'BASE TABLE') AS BIGINT) AS table_count,
       CAST(count(*) FILTER (WHERE table_type = 'VIEW') AS BIGINT) AS view_count
FROM src_tables
GROUP BY table_catalog, table_schema
