-- Readings with NULLs filled by linear interpolation in time between the nearest valued rows of the city.
WITH r AS (SELECT city, weather_time, ingestion_timestamp, temperature, humidity, wind_speed, epoch_us(weather_time) AS t
           FROM weather_curated WHERE city IS NOT NULL AND weather_time IS NOT NULL),
w AS (SELECT *,
    
    arg_max({'t': t, 'v': CAST(temperature AS DOUBLE)}, (t, ingestion_timestamp)) FILTER (WHERE temperature IS NOT NULL)
      OVER (PARTITION BY city ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_p,
    arg_min({'t': t, 'v': CAST(temperature AS DOUBLE)}, (t, ingestion_timestamp)) FILTER (WHERE temperature IS NOT NULL)
      OVER (PARTITION BY city ORDER BY t RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temperature_n,
    arg_max({'t': t, 'v': CAST(humidity AS DOUBLE)}, (t, ingestion_timestamp)) FILTER (WHERE humidity IS NOT NULL)
      OVER (PARTITION BY city ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS humidity_p,
    arg_min({'t': t, 'v': CAST(humidity AS DOUBLE)}, (t, ingestion_timestamp)) FILTER (WHERE humidity IS NOT NULL)
      OVER (PARTITION BY city ORDER BY t RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS humidity_n,
    arg_max({'t': t, 'v': CAST(wind_speed AS DOUBLE)}, (t, ingestion_timestamp)) FILTER (WHERE wind_speed IS NOT NULL)
      OVER (PARTITION BY city ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed_p,
    arg_min({'t': t, 'v': CAST(wind_speed AS DOUBLE)}, (t, ingestion_timestamp)) FILTER (WHERE wind_speed IS NOT NULL)
      OVER (PARTITION BY city ORDER BY t RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed_n
  FROM r)
SELECT city, weather_time, ingestion_timestamp,
  coalesce(CAST(temperature AS DOUBLE), CASE WHEN temperature_n.t = temperature_p.t THEN (temperature_p.v + temperature_n.v) / 2 ELSE temperature_p.v + (temperature_n.v - temperature_p.v) * (t - temperature_p.t) / (temperature_n.t - temperature_p.t) END) AS temperature,
  CAST(CASE WHEN humidity IS NOT NULL THEN humidity ELSE sign(CASE WHEN humidity_n.t = humidity_p.t THEN (humidity_p.v + humidity_n.v) / 2 ELSE humidity_p.v + (humidity_n.v - humidity_p.v) * (t - humidity_p.t) / (humidity_n.t - humidity_p.t) END) * floor(abs(CASE WHEN humidity_n.t = humidity_p.t THEN (humidity_p.v + humidity_n.v) / 2 ELSE humidity_p.v + (humidity_n.v - humidity_p.v) * (t - humidity_p.t) / (humidity_n.t - humidity_p.t) END) + 0.5) END AS INTEGER) AS humidity,
  coalesce(CAST(wind_speed AS DOUBLE), CASE WHEN wind_speed_n.t = wind_speed_p.t THEN (wind_speed_p.v + wind_speed_n.v) / 2 ELSE wind_speed_p.v + (wind_speed_n.v - wind_speed_p.v) * (t - wind_speed_p.t) / (wind_speed_n.t - wind_speed_p.t) END) AS wind_speed,
  list_filter([CASE WHEN temperature IS NULL AND CASE WHEN temperature_n.t = temperature_p.t THEN (temperature_p.v + temperature_n.v) / 2 ELSE temperature_p.v + (temperature_n.v - temperature_p.v) * (t - temperature_p.t) / (temperature_n.t - temperature_p.t) END IS NOT NULL THEN 'temperature' END, CASE WHEN humidity IS NULL AND CASE WHEN humidity_n.t = humidity_p.t THEN (humidity_p.v + humidity_n.v) / 2 ELSE humidity_p.v + (humidity_n.v - humidity_p.v) * (t - humidity_p.t) / (humidity_n.t - humidity_p.t) END IS NOT NULL THEN 'humidity' END, CASE WHEN wind_speed IS NULL AND CASE WHEN wind_speed_n.t = wind_speed_p.t THEN (wind_speed_p.v + wind_speed_n.v) / 2 ELSE wind_speed_p.v + (wind_speed_n.v - wind_speed_p.v) * (t - wind_speed_p.t) / (wind_speed_n.t - wind_speed_p.t) END IS NOT NULL THEN 'wind_speed' END], lambda x: x IS NOT NULL) AS filled
FROM w
