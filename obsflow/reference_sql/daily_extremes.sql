-- Hottest and coldest city per day (ties to the smallest label).
WITH per AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, max(temperature) AS tmax, min(temperature) AS tmin, avg(temperature) AS daily_mean
FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
SELECT weather_date,
  arg_min_null(city, (-tmax, city)) AS hottest_city, max(tmax) AS hottest_temperature,
  arg_min_null(city, (tmin, city)) AS coldest_city, min(tmin) AS coldest_temperature, count(*) AS cities
FROM per GROUP BY weather_date
