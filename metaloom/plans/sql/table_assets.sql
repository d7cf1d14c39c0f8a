-- Assets of type exactly 'Table'.
SELECT guid, qualified_name, name, update_time, create_time FROM catalog_assets WHERE type_name = 'Table'
