-- The newest reading per city.
SELECT city, weather_time, temperature, temperature_unit, humidity, wind_speed, wind_speed_unit, ingestion_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY weather_time DESC, ingestion_timestamp DESC,
        temperature DESC NULLS LAST, temperature_unit DESC NULLS LAST, humidity DESC NULLS LAST,
        wind_speed DESC NULLS LAST, wind_speed_unit DESC NULLS LAST) AS rn
      FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL) WHERE rn = 1
