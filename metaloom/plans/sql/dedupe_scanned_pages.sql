-- Every scanned page once (latest lastAccessed), with its number of scan rows.
SELECT guid, appGuid, lastAccessed, times_seen FROM (
  SELECT guid, appGuid, lastAccessed, count(*) OVER (PARTITION BY guid) AS times_seen,
         row_number() OVER (PARTITION BY guid ORDER BY CAST(lastAccessed AS TIMESTAMPTZ) DESC,
                            appGuid DESC, lastAccessed DESC) AS rn
  FROM rest_pages)
WHERE rn = 1
