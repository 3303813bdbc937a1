-- Raw and curated row counts per ingestion day, with rows missing on either side.
WITH r AS (SELECT city, ingestion_timestamp, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day FROM weather_raw),
c AS (SELECT city, ingestion_timestamp, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day FROM weather_curated),
days AS (SELECT day FROM r UNION SELECT day FROM c)
SELECT day AS ingestion_date,
  (SELECT count(*) FROM r WHERE r.day = days.day) AS raw_rows,
  (SELECT count(*) FROM c WHERE c.day = days.day) AS curated_rows,
  (SELECT count(*) FROM r WHERE r.day = days.day AND NOT EXISTS (SELECT 1 FROM c WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp)) AS missing,
  (SELECT count(*) FROM c WHERE c.day = days.day AND NOT EXISTS (SELECT 1 FROM r WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp)) AS extra
FROM days
