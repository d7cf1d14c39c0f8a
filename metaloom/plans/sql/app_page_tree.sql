-- Live apps with their live pages as sorted children.
WITH live_pages AS (
  SELECT * FROM rest_pages
  WHERE deletedAt IS NULL AND NOT coalesce(isArchived, false)
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY CAST(lastAccessed AS TIMESTAMPTZ) DESC,
                             name DESC, appGuid DESC, pageType DESC, categoryName DESC) = 1
),
kids AS (
  SELECT appGuid, list_sort(list({'value': guid, 'title': name, 'children': []::VARCHAR[]})) AS children
  FROM live_pages GROUP BY appGuid
)
SELECT a.guid AS value, a.name AS title,
       coalesce(k.children, []::STRUCT(value VARCHAR, title VARCHAR, children VARCHAR[])[]) AS children
FROM rest_apps a LEFT JOIN kids k ON k.appGuid = a.guid
WHERE a.deletedAt IS NULL
