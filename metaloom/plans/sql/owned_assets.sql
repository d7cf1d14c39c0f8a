-- Tables, views and databases, once per distinct non-null owner.
WITH owned AS (
  SELECT owner, guid, qualified_name, name, type_name, description, user_description
  FROM (SELECT *, unnest(list_distinct(list_filter(owner_users, lambda x: x IS NOT NULL))) AS owner
        FROM catalog_assets WHERE type_name IN ('Table', 'View', 'Database'))
)
SELECT * FROM owned
