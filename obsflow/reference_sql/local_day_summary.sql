-- Daily figures dated by the written local wall time, with UTC instants.
WITH w AS (
  SELECT city, CASE WHEN regexp_full_match(current['time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') THEN TRY_CAST(replace(current['time'], 'T', ' ') AS TIMESTAMP) END AS wall,
    TRY_CAST(current['temperature_2m'] AS DOUBLE) AS temperature,
    TRY_CAST(trunc(TRY_CAST(current['relative_humidity_2m'] AS DOUBLE)) AS INTEGER) AS humidity,
    coalesce(utc_offset_seconds, 0) AS off
  FROM weather_raw)
SELECT city, CAST(wall AS DATE) AS local_date,
  CAST(sign(sum(CAST(round(temperature * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(temperature * 1e6) AS HUGEINT))) + count(temperature) * 5000) // (count(temperature) * 10000)) AS DOUBLE) / 100 AS avg_temperature, CAST(sign(max(temperature)) * ((abs(CAST(round(max(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS max_temperature,
  CAST(sign(min(temperature)) * ((abs(CAST(round(min(temperature) * 1e6) AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS min_temperature, CAST(sign(sum(CAST(round(humidity * 1e6) AS HUGEINT))) * ((abs(sum(CAST(round(humidity * 1e6) AS HUGEINT))) + count(humidity) * 5000) // (count(humidity) * 10000)) AS DOUBLE) / 100 AS avg_humidity,
  min(wall - to_seconds(off)) AS first_utc, max(wall - to_seconds(off)) AS last_utc
FROM w WHERE wall IS NOT NULL GROUP BY ALL
