-- Live pages, once per guid, latest scan first.
WITH live_pages AS (
  SELECT * FROM rest_pages
  WHERE deletedAt IS NULL AND NOT coalesce(isArchived, false)
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY CAST(lastAccessed AS TIMESTAMPTZ) DESC,
                             name DESC, appGuid DESC, pageType DESC, categoryName DESC) = 1
)
SELECT guid, name, appGuid, pageType, categoryName FROM live_pages
