-- Observations recorded more than once.
WITH t AS (SELECT * EXCLUDE (silver_processed_timestamp) FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL),
dr AS (SELECT city, weather_time, count(*) AS n FROM (SELECT DISTINCT * FROM t) GROUP BY ALL)
SELECT t.city, t.weather_time, count(*) AS copies, count(DISTINCT ingestion_timestamp) AS ingestions,
  count(*) - any_value(dr.n) AS identical_rows, min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM t JOIN dr ON t.city = dr.city AND t.weather_time = dr.weather_time
GROUP BY t.city, t.weather_time HAVING count(*) > 1
