-- With no selection, every live app.
SELECT guid, name FROM rest_apps WHERE deletedAt IS NULL
