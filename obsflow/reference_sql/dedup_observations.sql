-- The last-ingested row per (city, weather_time).
SELECT city, weather_time, latitude, longitude, elevation, temperature, temperature_unit, humidity, wind_speed, wind_speed_unit, ingestion_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY city, weather_time ORDER BY ingestion_timestamp DESC, silver_processed_timestamp DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
        elevation DESC NULLS LAST, temperature DESC NULLS LAST, temperature_unit DESC NULLS LAST, humidity DESC NULLS LAST,
        wind_speed DESC NULLS LAST, wind_speed_unit DESC NULLS LAST) AS rn
      FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL)
WHERE rn = 1
