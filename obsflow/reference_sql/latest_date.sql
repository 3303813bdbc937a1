-- Newest UTC observation date and the rows on it.
WITH days AS (SELECT CAST(timezone('UTC', weather_time) AS DATE) AS d FROM weather_curated WHERE weather_time IS NOT NULL)
SELECT (SELECT max(d) FROM days) AS latest_date,
       (SELECT count(*) FROM days WHERE d = (SELECT max(d) FROM days)) AS rows_on_date
