-- Raw rows whose (city, ingestion_timestamp) has no curated pair.
SELECT * FROM weather_raw r
WHERE NOT EXISTS (SELECT 1 FROM weather_curated c WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp)
