-- Change of the daily mean from the city's previous observed day.
WITH per AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, max(temperature) AS tmax, min(temperature) AS tmin, avg(temperature) AS daily_mean
FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL),
l AS (SELECT city, weather_date, daily_mean, lag(weather_date) OVER w AS previous_date, lag(daily_mean) OVER w AS previous_mean
      FROM per WINDOW w AS (PARTITION BY city ORDER BY weather_date))
SELECT city, weather_date, daily_mean, previous_date, previous_mean, daily_mean - previous_mean AS change,
  CAST(date_diff('day', previous_date, weather_date) AS INTEGER) AS days_between FROM l
