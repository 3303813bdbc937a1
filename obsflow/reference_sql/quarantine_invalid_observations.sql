-- Curated rows failing any check, with the failed checks in order.
WITH f AS (SELECT city, weather_time, ingestion_timestamp, temperature, humidity, wind_speed,
  list_filter([
    CASE WHEN city IS NULL OR trim(city) = '' THEN 'no_city' END,
    CASE WHEN weather_time IS NULL THEN 'no_time' END,
    CASE WHEN temperature IS NULL THEN 'no_temperature' END,
    CASE WHEN (temperature_unit = '°C' AND (temperature < -90 OR temperature > 60)) OR (temperature_unit = '°F' AND (temperature < -130 OR temperature > 140)) THEN 'temperature_range' END,
    CASE WHEN humidity IS NULL OR humidity < 0 OR humidity > 100 THEN 'humidity_range' END,
    CASE WHEN wind_speed < 0 THEN 'wind_range' END,
    CASE WHEN epoch_us(weather_time) - epoch_us(ingestion_timestamp) > 3600000000 THEN 'time_after_ingestion' END
  ], lambda x: x IS NOT NULL) AS reasons FROM weather_curated)
SELECT * FROM f WHERE len(reasons) > 0
