-- Rows per city and unit combination.
SELECT city, temperature_unit, humidity_unit, wind_speed_unit, count(*) AS rows
FROM weather_curated GROUP BY ALL
