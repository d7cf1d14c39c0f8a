-- With no selection, every live page of a live app.
WITH live_pages AS (
  SELECT * FROM rest_pages
  WHERE deletedAt IS NULL AND NOT coalesce(isArchived, false)
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY CAST(lastAccessed AS TIMESTAMPTZ) DESC,
                             name DESC, appGuid DESC, pageType DESC, categoryName DESC) = 1
)
SELECT guid, appGuid FROM live_pages
WHERE appGuid IN (SELECT guid FROM rest_apps WHERE deletedAt IS NULL)
