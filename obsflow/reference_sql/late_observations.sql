-- Rows ingested more than 60 minutes after their observation time.
SELECT city, weather_time, ingestion_timestamp,
  (epoch_us(ingestion_timestamp) - epoch_us(weather_time)) / 60000000.0 AS lag_minutes,
  CAST(timezone('UTC', weather_time) AS DATE) <> CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS crosses_day
FROM weather_curated
WHERE weather_time IS NOT NULL AND ingestion_timestamp IS NOT NULL
  AND (epoch_us(ingestion_timestamp) - epoch_us(weather_time)) / 60000000.0 > 60
