-- Daily figures in Celsius and km/h.
WITH c AS (
  SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, humidity,
    CASE WHEN temperature_unit = '°C' THEN temperature WHEN temperature_unit = '°F' THEN (temperature - 32) * 5 / 9 END AS t,
    CASE WHEN wind_speed_unit = 'km/h' THEN wind_speed WHEN wind_speed_unit = 'm/s' THEN wind_speed * 3.6 END AS w,
    ((temperature IS NOT NULL AND temperature_unit = '°F') OR (wind_speed IS NOT NULL AND wind_speed_unit = 'm/s')) AS conv
  FROM weather_curated WHERE weather_time IS NOT NULL)
SELECT city, weather_date,
  CAST(sign(sum(CAST(round(t * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(t * 1e6) AS HUGEINT))) + count(t) * 5000) // (count(t) * 10000)) AS DOUBLE) / 100 AS avg_temperature_c, CAST(sign(max(t)) * ((abs(CAST(round(max(t) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature_c, CAST(sign(min(t)) * ((abs(CAST(round(min(t) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature_c,
  CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity, CAST(sign(sum(CAST(round(w * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(w * 1e6) AS HUGEINT))) + count(w) * 5000) // (count(w) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed_kmh,
  count(*) FILTER (WHERE conv) AS converted_rows
FROM c GROUP BY ALL
