-- The summary after ingesting the landed responses, curating every raw row without a curated
-- key (old gaps and new fetches) and upserting the newest observation day (audit time not stated).
WITH ok AS (
  SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM responses)
  WHERE COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)),
fresh AS (
  SELECT city, fetched_at AS ingestion_timestamp,
    TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.current.temperature_2m') END AS DOUBLE) AS temperature,
    TRY_CAST(trunc(TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.current.relative_humidity_2m') END AS DOUBLE)) AS INTEGER) AS humidity,
    TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.current.wind_speed_10m') END AS DOUBLE) AS wind_speed,
    CASE WHEN regexp_full_match(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.current.time') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') THEN TRY_CAST(replace(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.current.time') END, 'T', ' ') AS TIMESTAMP) END AS weather_time
  FROM ok),
old_gaps AS (
  SELECT city, ingestion_timestamp,
    TRY_CAST(current['temperature_2m'] AS DOUBLE) AS temperature,
    TRY_CAST(trunc(TRY_CAST(current['relative_humidity_2m'] AS DOUBLE)) AS INTEGER) AS humidity,
    TRY_CAST(current['wind_speed_10m'] AS DOUBLE) AS wind_speed,
    CASE WHEN regexp_full_match(current['time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') THEN TRY_CAST(replace(current['time'], 'T', ' ') AS TIMESTAMP) END AS weather_time
  FROM weather_raw r
  WHERE NOT EXISTS (SELECT 1 FROM weather_curated c WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp)),
added AS (
  SELECT * FROM fresh f
  WHERE NOT EXISTS (SELECT 1 FROM weather_curated c WHERE c.city = f.city AND c.ingestion_timestamp = f.ingestion_timestamp)
  UNION ALL SELECT * FROM old_gaps),
curated AS (
  SELECT city, weather_time, temperature, humidity, wind_speed FROM weather_curated
  UNION ALL SELECT city, weather_time, temperature, humidity, wind_speed FROM added),
src AS (
  SELECT city, weather_date, CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature,
    CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
    CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature,
    CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
    CAST(sign(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(wind_speed * 1e6) AS HUGEINT))) + count(wind_speed) * 5000) // (count(wind_speed) * 10000)) AS DOUBLE) / 100 AS avg_wind_speed
  FROM (SELECT *, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date FROM curated WHERE weather_time IS NOT NULL)
  WHERE weather_date = (SELECT max(CAST(timezone('UTC', weather_time) AS DATE)) FROM curated)
  GROUP BY city, weather_date),
upd AS (
  SELECT t.city, t.weather_date,
    CASE WHEN s.weather_date IS NULL THEN t.avg_temperature ELSE s.avg_temperature END AS avg_temperature,
    CASE WHEN s.weather_date IS NULL THEN t.max_temperature ELSE s.max_temperature END AS max_temperature,
    CASE WHEN s.weather_date IS NULL THEN t.min_temperature ELSE s.min_temperature END AS min_temperature,
    CASE WHEN s.weather_date IS NULL THEN t.avg_humidity ELSE s.avg_humidity END AS avg_humidity,
    CASE WHEN s.weather_date IS NULL THEN t.avg_wind_speed ELSE s.avg_wind_speed END AS avg_wind_speed
  FROM daily_summary t LEFT JOIN src s ON t.city = s.city AND t.weather_date = s.weather_date),
ins AS (SELECT * FROM src s WHERE NOT EXISTS (SELECT 1 FROM daily_summary t WHERE t.city = s.city AND t.weather_date = s.weather_date))
SELECT * FROM upd UNION ALL SELECT * FROM ins
