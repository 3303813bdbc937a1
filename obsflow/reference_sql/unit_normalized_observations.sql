-- Curated readings in Celsius and km/h with conversion flags.
SELECT city, weather_time, ingestion_timestamp, latitude, longitude,
  CASE WHEN temperature_unit = '°C' THEN temperature WHEN temperature_unit = '°F' THEN (temperature - 32) * 5 / 9 END AS temperature_c,
  humidity,
  CASE WHEN wind_speed_unit = 'km/h' THEN wind_speed WHEN wind_speed_unit = 'm/s' THEN wind_speed * 3.6 END AS wind_speed_kmh,
  coalesce(temperature IS NOT NULL AND temperature_unit = '°F', false) AS temperature_converted,
  coalesce(wind_speed IS NOT NULL AND wind_speed_unit = 'm/s', false) AS wind_converted
FROM weather_curated
