-- Tables whose name neither starts with tmp_ nor ends with _TMP.
SELECT table_catalog, table_schema, table_name, table_type
FROM src_tables
WHERE NOT coalesce(regexp_matches(table_name, '^tmp_|_TMP$'), false)
