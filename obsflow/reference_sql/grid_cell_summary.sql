-- Daily temperature figures per one-degree cell.
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date,
  count(DISTINCT city) AS cities, count(*) AS observations, avg(temperature) AS avg_temperature,
  max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM weather_curated
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND weather_time IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
