-- Labels reporting more than one elevation.
SELECT city, count(DISTINCT elevation) AS distinct_elevations, min(elevation) AS min_elevation, max(elevation) AS max_elevation, count(*) AS rows
FROM weather_raw WHERE city IS NOT NULL AND elevation IS NOT NULL GROUP BY city HAVING count(DISTINCT elevation) >= 2
