-- Observations, span and coverage per city label.
SELECT city, count(*) AS observations, count(weather_time) AS timed, min(weather_time) AS first_time, max(weather_time) AS last_time,
  CAST(count(DISTINCT CAST(timezone('UTC', weather_time) AS DATE)) AS INTEGER) AS days_observed,
  CAST(date_diff('day', min(CAST(timezone('UTC', weather_time) AS DATE)), max(CAST(timezone('UTC', weather_time) AS DATE))) + 1 AS INTEGER) AS days_in_range,
  CAST(count(DISTINCT CAST(timezone('UTC', weather_time) AS DATE)) AS DOUBLE) / (date_diff('day', min(CAST(timezone('UTC', weather_time) AS DATE)), max(CAST(timezone('UTC', weather_time) AS DATE))) + 1) AS coverage
FROM weather_curated GROUP BY city
