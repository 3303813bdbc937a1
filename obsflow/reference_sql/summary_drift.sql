-- Stored summary rows that are stale, missing or orphaned against a recomputation.
WITH fresh AS (
  SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature,
  CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
  CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature,
  CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
  CAST(sign(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) + count(wind_speed) * 5000) // (count(wind_speed) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed
  FROM weather_curated WHERE weather_time IS NOT NULL GROUP BY ALL),
j AS (SELECT s.city AS s_city, s.weather_date AS s_date, f.city AS f_city, f.weather_date AS f_date,
        s.avg_temperature AS sa, f.avg_temperature AS fa,
        (s.avg_temperature IS DISTINCT FROM f.avg_temperature OR s.max_temperature IS DISTINCT FROM f.max_temperature
         OR s.min_temperature IS DISTINCT FROM f.min_temperature OR s.avg_humidity IS DISTINCT FROM f.avg_humidity
         OR s.avg_wind_speed IS DISTINCT FROM f.avg_wind_speed) AS differs
      FROM daily_summary s FULL OUTER JOIN fresh f ON s.city = f.city AND s.weather_date = f.weather_date)
SELECT coalesce(s_city, f_city) AS city, coalesce(s_date, f_date) AS weather_date,
  CASE WHEN s_date IS NOT NULL AND f_date IS NOT NULL THEN 'stale' WHEN f_date IS NOT NULL THEN 'missing' ELSE 'orphan' END AS status,
  sa AS stored_avg_temperature, fa AS fresh_avg_temperature
FROM j WHERE NOT (s_date IS NOT NULL AND f_date IS NOT NULL AND NOT differs)
