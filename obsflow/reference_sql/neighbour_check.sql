-- Each point and hour against the median of all other points within 50 km in that hour.
WITH points AS (SELECT latitude, longitude, date_trunc('hour', weather_time) AS hour,
  avg(CASE temperature_unit WHEN '°C' THEN temperature ELSE (temperature - 32) * 5 / 9 END) AS t
FROM weather_curated WHERE weather_time IS NOT NULL AND temperature IS NOT NULL AND temperature_unit IN ('°C', '°F')
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
pairs AS (SELECT a.*, b.t AS other FROM points a JOIN points b ON a.hour = b.hour
  AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
WHERE 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 50)
SELECT latitude, longitude, hour, t AS temperature, count(*) AS neighbours, median(other) AS expected, t - median(other) AS difference
FROM pairs GROUP BY latitude, longitude, hour, t
