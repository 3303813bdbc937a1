-- Readings more than three population standard deviations from their city's mean.
WITH r AS (SELECT * FROM weather_curated WHERE city IS NOT NULL AND temperature IS NOT NULL),
s AS (SELECT city, count(*) AS n, avg(temperature) AS city_mean, stddev_pop(temperature) AS city_stddev FROM r GROUP BY city)
SELECT r.city, weather_time, ingestion_timestamp, temperature, city_mean, city_stddev, (temperature - city_mean) / city_stddev AS z
FROM r JOIN s USING (city)
WHERE n >= 10 AND city_stddev > 0 AND abs((temperature - city_mean) / city_stddev) > 3
