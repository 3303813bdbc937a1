-- Mean of daily means over the day and the six days before it.
WITH per AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, max(temperature) AS tmax, min(temperature) AS tmin, avg(temperature) AS daily_mean
FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
SELECT city, weather_date, daily_mean,
  avg(daily_mean) OVER w AS rolling_mean, CAST(count(daily_mean) OVER w AS INTEGER) AS days_in_window
FROM per WINDOW w AS (PARTITION BY city ORDER BY weather_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
