-- Per label: newest observation and ingestion and hours behind the newest observation overall.
WITH p AS (SELECT city, max(weather_time) AS last_observation, max(ingestion_timestamp) AS last_ingestion, count(*) AS observations
           FROM weather_curated WHERE weather_time IS NOT NULL GROUP BY city)
SELECT city, last_observation, last_ingestion, observations,
  (epoch_us((SELECT max(weather_time) FROM weather_curated)) - epoch_us(last_observation)) / 3.6e9 AS hours_behind,
  (epoch_us((SELECT max(weather_time) FROM weather_curated)) - epoch_us(last_observation)) / 3.6e9 > 6.0 AS stale
FROM p
