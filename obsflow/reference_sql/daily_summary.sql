-- Daily figures per exact city label and UTC date, exact means rounded half away from zero.
SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date,
  CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature,
  CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
  CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature,
  CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
  CAST(sign(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) + count(wind_speed) * 5000) // (count(wind_speed) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed,
  count(*) AS observations
FROM weather_curated WHERE weather_time IS NOT NULL
GROUP BY ALL
