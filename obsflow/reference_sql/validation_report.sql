-- Raw rows failing each data-quality check per UTC ingestion day.
WITH f AS (
  SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS d,
    current IS NULL AS no_current,
    current['time'] IS NULL AS no_time,
    current['time'] IS NOT NULL AND NOT regexp_full_match(current['time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') AS bad_time,
    current['temperature_2m'] IS NOT NULL AND TRY_CAST(current['temperature_2m'] AS DOUBLE) IS NULL AS bad_temperature,
    current IS NULL OR current['wind_speed_10m'] IS NULL AS missing_wind,
    TRY_CAST(current['relative_humidity_2m'] AS DOUBLE) IS NOT NULL
      AND (TRY_CAST(current['relative_humidity_2m'] AS DOUBLE) <> floor(TRY_CAST(current['relative_humidity_2m'] AS DOUBLE))
           OR contains(current['relative_humidity_2m'], '.')) AS fractional_humidity,
    coalesce(current_units['temperature_2m'] <> '°C', false) OR coalesce(current_units['wind_speed_10m'] <> 'km/h', false) AS non_metric_unit,
    coalesce(epoch_us(ingestion_timestamp) - epoch_us(CASE WHEN regexp_full_match(current['time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') THEN TRY_CAST(replace(current['time'], 'T', ' ') AS TIMESTAMP) END) > 3600000000, false) AS late
  FROM weather_raw),
c AS (SELECT d, count(*) AS total, count(*) FILTER (WHERE coalesce(no_current, false)) AS no_current, count(*) FILTER (WHERE coalesce(no_time, false)) AS no_time, count(*) FILTER (WHERE coalesce(bad_time, false)) AS bad_time, count(*) FILTER (WHERE coalesce(bad_temperature, false)) AS bad_temperature, count(*) FILTER (WHERE coalesce(missing_wind, false)) AS missing_wind, count(*) FILTER (WHERE coalesce(fractional_humidity, false)) AS fractional_humidity, count(*) FILTER (WHERE coalesce(non_metric_unit, false)) AS non_metric_unit, count(*) FILTER (WHERE coalesce(late, false)) AS late FROM f GROUP BY d),
u AS (UNPIVOT c ON no_current, no_time, bad_time, bad_temperature, missing_wind, fractional_humidity, non_metric_unit, late INTO NAME "check" VALUE rows)
SELECT d AS ingestion_date, "check", rows, rows / total AS share FROM u WHERE rows > 0
