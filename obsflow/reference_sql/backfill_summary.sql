-- The summary after upserting every observation date per city (audit time not stated).
WITH src AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature,
  CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
  CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature,
  CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
  CAST(sign(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) + count(wind_speed) * 5000) // (count(wind_speed) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed
  FROM weather_curated WHERE weather_time IS NOT NULL GROUP BY ALL),
upd AS (
  SELECT coalesce(s.city, t.city) AS city, t.weather_date,
    CASE WHEN s.weather_date IS NULL THEN t.avg_temperature ELSE s.avg_temperature END AS avg_temperature,
    CASE WHEN s.weather_date IS NULL THEN t.max_temperature ELSE s.max_temperature END AS max_temperature,
    CASE WHEN s.weather_date IS NULL THEN t.min_temperature ELSE s.min_temperature END AS min_temperature,
    CASE WHEN s.weather_date IS NULL THEN t.avg_humidity ELSE s.avg_humidity END AS avg_humidity,
    CASE WHEN s.weather_date IS NULL THEN t.avg_wind_speed ELSE s.avg_wind_speed END AS avg_wind_speed
  FROM daily_summary t LEFT JOIN src s ON t.city = s.city AND t.weather_date = s.weather_date),
ins AS (SELECT * FROM src s WHERE NOT EXISTS (SELECT 1 FROM daily_summary t WHERE t.city = s.city AND t.weather_date = s.weather_date))
SELECT * FROM upd UNION ALL SELECT * FROM ins
