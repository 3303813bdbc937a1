-- How a recomputation of every city and day relates to the stored summary.
WITH fresh AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date,
  CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature,
  CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
  CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature,
  CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
  CAST(sign(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) + count(wind_speed) * 5000) // (count(wind_speed) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed
FROM weather_curated WHERE weather_time IS NOT NULL GROUP BY ALL),
days AS (SELECT f.city, f.weather_date, bool_or(s.weather_date IS NOT NULL) AS stored,
  bool_or(s.weather_date IS NOT NULL AND (f.avg_temperature IS DISTINCT FROM s.avg_temperature OR f.max_temperature IS DISTINCT FROM s.max_temperature OR f.min_temperature IS DISTINCT FROM s.min_temperature OR f.avg_humidity IS DISTINCT FROM s.avg_humidity OR f.avg_wind_speed IS DISTINCT FROM s.avg_wind_speed)) AS differs
FROM fresh f LEFT JOIN daily_summary s ON f.city = s.city AND f.weather_date = s.weather_date GROUP BY ALL)
SELECT count(DISTINCT weather_date) AS dates, count(*) AS recomputed, count_if(differs) AS changed,
  count_if(NOT stored) AS added, count_if(stored AND NOT differs) AS unchanged FROM days
