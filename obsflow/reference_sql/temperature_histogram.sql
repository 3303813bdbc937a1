-- Readings and cities per day and five-degree Celsius band.
SELECT CAST(timezone('UTC', weather_time) AS DATE) AS weather_date, CAST(5 * floor(temperature / 5) AS INTEGER) AS band_low,
  count(*) AS readings, count(DISTINCT city) AS cities
FROM weather_curated WHERE weather_time IS NOT NULL AND temperature IS NOT NULL AND temperature_unit = '°C'
GROUP BY ALL
