-- Figures per (city, day), city, day and overall.
WITH c AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, temperature FROM weather_curated WHERE weather_time IS NOT NULL)
SELECT CASE grouping(city, weather_date) WHEN 0 THEN 'city_day' WHEN 1 THEN 'city' WHEN 2 THEN 'day' ELSE 'all' END AS level,
  city, weather_date, count(*) AS observations,
  CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature, CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature, CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature
FROM c GROUP BY CUBE (city, weather_date)
