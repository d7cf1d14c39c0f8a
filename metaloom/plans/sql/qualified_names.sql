-- Column and table qualified names; null when any part is null.
SELECT table_catalog, table_schema, table_name, column_name,
       'default/mysql/1704067200' || '/' || table_catalog || '/' || table_schema || '/' || table_name
         || '/' || column_name AS qualified_name,
       'default/mysql/1704067200' || '/' || table_catalog || '/' || table_schema || '/' || table_name
         AS parent_qualified_name
FROM src_columns
