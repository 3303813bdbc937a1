-- Mean temperature and humidity per city and UTC hour of day.
SELECT city, CAST(hour(timezone('UTC', weather_time)) AS INTEGER) AS hour, avg(temperature) AS avg_temperature,
  avg(humidity) AS avg_humidity, count(*) AS observations
FROM weather_curated WHERE weather_time IS NOT NULL GROUP BY ALL
