-- Figures of each city and day over all rows known after each curation run.
WITH timed AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, silver_processed_timestamp AS processed,
  temperature, humidity, wind_speed FROM weather_curated WHERE weather_time IS NOT NULL),
runs AS (SELECT city, weather_date, processed AS known_from, CAST(row_number() OVER w AS INTEGER) AS version, lead(processed) OVER w AS known_until
FROM (SELECT DISTINCT city, weather_date, processed FROM timed) WINDOW w AS (PARTITION BY city, weather_date ORDER BY processed))
SELECT r.city, r.weather_date, version, known_from, known_until,
  CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature,
  CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
  CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature,
  CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
  CAST(sign(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) + count(wind_speed) * 5000) // (count(wind_speed) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed,
  count(*) AS observations
FROM runs r JOIN timed t ON t.city IS NOT DISTINCT FROM r.city AND t.weather_date = r.weather_date AND t.processed <= r.known_from
GROUP BY r.city, r.weather_date, version, known_from, known_until
