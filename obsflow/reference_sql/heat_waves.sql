-- Spells of three or more consecutive days above a city's own threshold of daily maxima.
WITH daily AS (SELECT city, CAST(timezone('UTC', weather_time) AS DATE) AS d,
  max(CASE temperature_unit WHEN '°C' THEN temperature WHEN '°F' THEN round((temperature - 32) * 5 / 9, 2) END) AS peak
FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL GROUP BY ALL HAVING peak IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY peak) AS place, count(*) OVER (PARTITION BY city) AS n FROM daily),
limits AS (SELECT city, min(peak) AS threshold FROM ranked WHERE 10 * place >= 9 * n GROUP BY city),
hot AS (SELECT city, d, peak, threshold, d - CAST(row_number() OVER (PARTITION BY city ORDER BY d) AS INTEGER) AS spell
FROM daily JOIN limits USING (city) WHERE peak > threshold)
SELECT city, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS days, threshold,
  max(peak) AS peak_temperature, arg_max(d, struct_pack(p := peak, o := -epoch(d))) AS peak_date
FROM hot GROUP BY city, spell, threshold HAVING count(*) >= 3
