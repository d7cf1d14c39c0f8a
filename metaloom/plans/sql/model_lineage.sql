-- Models that live pages of live apps use, with the number of pages of each model.
WITH live_pages AS (
  SELECT * FROM rest_pages
  WHERE deletedAt IS NULL AND NOT coalesce(isArchived, false)
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY CAST(lastAccessed AS TIMESTAMPTZ) DESC,
                             name DESC, appGuid DESC, pageType DESC, categoryName DESC) = 1
), entries AS (
  SELECT 'default/planning/1704153600/' || p.appGuid || '/' || p.guid AS page_qualified_name,
         'default/planning/1704153600/' || p.appGuid AS app_qualified_name,
         unnest(d.modelInfos) AS entry
  FROM live_pages p
  JOIN rest_apps a ON a.guid = p.appGuid AND a.deletedAt IS NULL
  JOIN page_details d ON d.guid = p.guid AND d.pageType = lower(p.pageType)
), uses AS (
  SELECT json_extract_string(entry, '$.modelId') AS model_id, page_qualified_name, app_qualified_name,
         max(CASE WHEN json_type(entry, '$.modelName') = 'VARCHAR' THEN json_extract_string(entry, '$.modelName') END) AS model_name
  FROM (SELECT * FROM entries WHERE json_valid(entry))
  WHERE json_type(entry, '$.modelId') = 'VARCHAR' AND json_extract_string(entry, '$.modelId') <> ''
  GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY model_id) AS model_pages FROM uses
