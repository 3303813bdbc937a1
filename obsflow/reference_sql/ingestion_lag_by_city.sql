-- Distribution of ingestion lag in seconds per city, with the lower median.
WITH l AS (SELECT city, (epoch_us(ingestion_timestamp) - epoch_us(weather_time)) / 1e6 AS lag FROM weather_curated WHERE weather_time IS NOT NULL),
r AS (SELECT city, lag, row_number() OVER (PARTITION BY city ORDER BY lag) AS pos, count(*) OVER (PARTITION BY city) AS n FROM l)
SELECT city, count(*) AS rows, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag,
  max(lag) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag,
  count(*) FILTER (WHERE lag > 3600) AS late_rows, count(*) FILTER (WHERE lag < 0) AS ahead_rows
FROM r GROUP BY city
