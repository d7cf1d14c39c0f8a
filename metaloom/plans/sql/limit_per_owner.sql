-- The first 300 owned assets per owner by qualified name, then guid.
WITH owned AS (
  SELECT owner, guid, qualified_name, name, type_name, description, user_description
  FROM (SELECT *, unnest(list_distinct(list_filter(owner_users, lambda x: x IS NOT NULL))) AS owner
        FROM catalog_assets WHERE type_name IN ('Table', 'View', 'Database'))
)
SELECT owner, guid, qualified_name FROM owned
QUALIFY row_number() OVER (PARTITION BY owner ORDER BY qualified_name, guid) <= 300
