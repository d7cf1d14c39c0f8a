-- The commonest comment of described columns of the same name, for each undescribed column.
WITH named AS (
  SELECT *, regexp_replace(coalesce(column_comment, ''), '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS comment
  FROM src_columns
  WHERE table_schema IS NOT NULL AND table_schema NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')
), carried AS (
  SELECT column_name, comment, count(*) AS support,
         CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS described
  FROM named WHERE comment <> '' GROUP BY column_name, comment
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, comment) = 1
)
SELECT table_catalog, table_schema, table_name, n.column_name, c.comment AS suggestion, support, described
FROM named n JOIN carried c ON n.column_name = c.column_name
WHERE n.comment = ''
