-- Rows, cities and newer-column use per ingestion day and source.
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date, ingestion_source, count(*) AS rows, count(DISTINCT city) AS cities,
  count(api_version) AS with_api_version, count(*) FILTER (WHERE current IS NULL) AS without_current,
  count(*) FILTER (WHERE utc_offset_seconds IS NOT NULL AND utc_offset_seconds <> 0) AS local_zone_rows
FROM weather_raw GROUP BY ALL
