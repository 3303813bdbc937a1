-- Raw rows more than 30 days older than the newest one, if curated, lie in the archive.
SELECT r.*, CAST(timezone('UTC', r.ingestion_timestamp) AS DATE)
    < (SELECT max(CAST(timezone('UTC', ingestion_timestamp) AS DATE)) FROM weather_raw) - 30
  AND EXISTS (SELECT 1 FROM weather_curated c WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp) AS archived
FROM weather_raw r
