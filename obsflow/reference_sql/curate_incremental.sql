-- Curated after appending the flattened raw rows whose key is not curated yet (processing time not stated).
SELECT city, latitude, longitude, elevation, temperature, temperature_unit, humidity, humidity_unit, wind_speed,
  wind_speed_unit, weather_time, timezone, ingestion_timestamp, ingestion_source FROM weather_curated
UNION ALL
SELECT city, latitude, longitude, TRY_CAST(trunc(elevation) AS INTEGER) AS elevation,
  TRY_CAST(current['temperature_2m'] AS DOUBLE) AS temperature, current_units['temperature_2m'] AS temperature_unit,
  TRY_CAST(trunc(TRY_CAST(current['relative_humidity_2m'] AS DOUBLE)) AS INTEGER) AS humidity,
  current_units['relative_humidity_2m'] AS humidity_unit,
  TRY_CAST(current['wind_speed_10m'] AS DOUBLE) AS wind_speed, current_units['wind_speed_10m'] AS wind_speed_unit,
  CASE WHEN regexp_full_match(current['time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') THEN TRY_CAST(replace(current['time'], 'T', ' ') AS TIMESTAMP) END AS weather_time,
  timezone, ingestion_timestamp, ingestion_source
FROM weather_raw r
WHERE NOT EXISTS (SELECT 1 FROM weather_curated c WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp)
