-- Apps whose deletion time is null.
SELECT guid, name, description, customerId, deletedAt, mpCount, isFavorite
FROM rest_apps WHERE deletedAt IS NULL
