-- Ten hottest city-days by daily maximum.
WITH per AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, max(temperature) AS tmax, min(temperature) AS tmin, avg(temperature) AS daily_mean
FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY tmax DESC, city, weather_date) AS INTEGER) AS rank, city, weather_date, tmax AS max_temperature
FROM per ORDER BY tmax DESC, city, weather_date LIMIT 10
