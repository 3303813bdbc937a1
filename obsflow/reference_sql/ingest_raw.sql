-- The raw table after appending one row per distinct successful response (later body fields elevation_source and notice).
WITH ok AS (
  SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM responses)
  WHERE COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false))
SELECT city, current, current_units, elevation, generationtime_ms, ingestion_source, ingestion_timestamp, latitude,
  longitude, timezone, timezone_abbreviation, utc_offset_seconds, api_version, CAST(NULL AS VARCHAR) AS elevation_source, CAST(NULL AS VARCHAR) AS notice
FROM weather_raw
UNION ALL
SELECT city, CASE WHEN json_valid(body) AND json_type(body, '$.current') = 'OBJECT' THEN map_from_entries([struct_pack(k := k, v := json_extract_string(body, '$.current."' || k || '"')) for k in json_keys(body, '$.current')]) END, CASE WHEN json_valid(body) AND json_type(body, '$.current_units') = 'OBJECT' THEN map_from_entries([struct_pack(k := k, v := json_extract_string(body, '$.current_units."' || k || '"')) for k in json_keys(body, '$.current_units')]) END, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.elevation') AS DOUBLE) END, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.generationtime_ms') AS DOUBLE) END,
  'conditions-api-v2', fetched_at, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) END, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) END, CASE WHEN json_valid(body) AND json_type(body, '$.timezone') = 'VARCHAR' THEN json_extract_string(body, '$.timezone') END,
  CASE WHEN json_valid(body) AND json_type(body, '$.timezone_abbreviation') = 'VARCHAR' THEN json_extract_string(body, '$.timezone_abbreviation') END, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.utc_offset_seconds') AS BIGINT) END, CASE WHEN json_valid(body) AND json_type(body, '$.api_version') = 'VARCHAR' THEN json_extract_string(body, '$.api_version') END, CASE WHEN json_valid(body) AND json_type(body, '$.elevation_source') = 'VARCHAR' THEN json_extract_string(body, '$.elevation_source') END, CASE WHEN json_valid(body) AND json_type(body, '$.notice') = 'VARCHAR' THEN json_extract_string(body, '$.notice') END
FROM ok
