-- The daily summary as exported.
SELECT city, weather_date, avg_temperature, max_temperature, min_temperature, avg_humidity, avg_wind_speed, gold_processed_timestamp
FROM daily_summary
