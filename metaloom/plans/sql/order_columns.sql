-- Every column by schema, table and position.
SELECT table_schema, table_name, column_name, ordinal_position
FROM src_columns
ORDER BY table_schema, table_name, ordinal_position
