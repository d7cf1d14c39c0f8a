-- Distinct non-empty guids of live apps.
SELECT DISTINCT guid FROM rest_apps WHERE deletedAt IS NULL AND guid IS NOT NULL AND guid <> ''
