-- Per city and clock hour of its span, the latest reading at or before the hour.
WITH r AS (SELECT city, weather_time, ingestion_timestamp, temperature, humidity, wind_speed
           FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL),
span AS (SELECT city, date_trunc('hour', min(weather_time)) AS f, date_trunc('hour', max(weather_time)) AS l FROM r GROUP BY city),
grid AS (SELECT city, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour FROM span),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, weather_time
           ORDER BY ingestion_timestamp DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST, wind_speed DESC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT g.city, g.hour, b.temperature, b.humidity, b.wind_speed, b.weather_time AS source_time,
  (epoch_us(g.hour) - epoch_us(b.weather_time)) / 60000000.0 AS age_minutes
FROM grid g ASOF LEFT JOIN best b ON g.city = b.city AND g.hour >= b.weather_time
