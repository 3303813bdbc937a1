-- Dates inside each city's span without an observation, with their gap.
WITH days AS (SELECT DISTINCT city, CAST(timezone('UTC', weather_time) AS DATE) AS d FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL),
gaps AS (SELECT city, d, lag(d) OVER (PARTITION BY city ORDER BY d) AS prev FROM days)
SELECT city, CAST(g.x AS DATE) AS missing_date, CAST(prev + 1 AS DATE) AS gap_start, CAST(date_diff('day', prev, d) - 1 AS INTEGER) AS gap_length
FROM gaps, LATERAL (SELECT unnest(generate_series(CAST(prev + 1 AS TIMESTAMP), CAST(d - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS x) g
WHERE date_diff('day', prev, d) > 1
