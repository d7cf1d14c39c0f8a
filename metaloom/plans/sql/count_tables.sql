-- Tables and views of non-system schemas (no scope, no temp pattern).
SELECT CAST(count(*) AS BIGINT) AS table_count
FROM src_tables
WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
