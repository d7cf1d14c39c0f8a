-- App and page entities of a REST crawl with no selection.
WITH live_pages AS (
  SELECT * FROM rest_pages
  WHERE deletedAt IS NULL AND NOT coalesce(isArchived, false)
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY CAST(lastAccessed AS TIMESTAMPTZ) DESC,
                             name DESC, appGuid DESC, pageType DESC, categoryName DESC) = 1
)
SELECT 'APP' AS type_name, 'default/planning/1704153600' || '/' || guid AS qualified_name, name, guid AS source_id,
       regexp_replace(regexp_replace(substring(description, 1, 100000), '<[^>]+>', '', 'g'), '[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS description, NULL::VARCHAR AS app_qualified_name, NULL::VARCHAR AS app_name,
       NULL::VARCHAR AS category_name, NULL::VARCHAR AS page_type, NULL::BIGINT AS source_created_at,
       NULL::BIGINT AS source_updated_at, 'default/planning/1704153600' AS connection_qualified_name, 'ACTIVE' AS status
FROM rest_apps WHERE deletedAt IS NULL
UNION ALL
SELECT type_name, qualified_name, name, source_id, NULL, app_qualified_name, app_name, category_name,
       page_type, source_created_at, source_updated_at, 'default/planning/1704153600', 'ACTIVE'
FROM (SELECT 'PAGE' AS type_name, 'default/planning/1704153600' || '/' || p.appGuid || '/' || p.guid AS qualified_name, p.name,
       p.guid AS source_id, 'default/planning/1704153600' || '/' || p.appGuid AS app_qualified_name, a.name AS app_name,
       p.categoryName AS category_name, p.pageType AS page_type,
       CASE WHEN d.guid IS NOT NULL THEN (CASE WHEN regexp_matches(d.publishedAt, '^\d+$') THEN TRY_CAST(d.publishedAt AS BIGINT)
      WHEN regexp_matches(d.publishedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(d.publishedAt AS TIMESTAMPTZ)) END) END AS source_created_at,
       CASE WHEN d.guid IS NOT NULL THEN (CASE WHEN regexp_matches(d.updatedAt, '^\d+$') THEN TRY_CAST(d.updatedAt AS BIGINT)
      WHEN regexp_matches(d.updatedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN epoch_ms(CAST(d.updatedAt AS TIMESTAMPTZ)) END) END AS source_updated_at
FROM live_pages p
JOIN rest_apps a ON a.guid = p.appGuid AND a.deletedAt IS NULL
LEFT JOIN page_details d ON d.guid = p.guid AND d.pageType = lower(p.pageType))
