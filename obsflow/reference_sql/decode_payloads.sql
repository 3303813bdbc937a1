-- Successful responses decoded into raw-shaped rows keyed by response_id.
WITH ok AS (
  SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM responses)
  WHERE COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false))
SELECT response_id, city, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.elevation') AS DOUBLE) END AS elevation, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.generationtime_ms') AS DOUBLE) END AS generationtime_ms,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.utc_offset_seconds') AS BIGINT) END AS utc_offset_seconds, CASE WHEN json_valid(body) AND json_type(body, '$.timezone') = 'VARCHAR' THEN json_extract_string(body, '$.timezone') END AS timezone,
  CASE WHEN json_valid(body) AND json_type(body, '$.timezone_abbreviation') = 'VARCHAR' THEN json_extract_string(body, '$.timezone_abbreviation') END AS timezone_abbreviation,
  CASE WHEN json_valid(body) AND json_type(body, '$.current') = 'OBJECT' THEN map_from_entries([struct_pack(k := k, v := json_extract_string(body, '$.current."' || k || '"')) for k in json_keys(body, '$.current')]) END AS current, CASE WHEN json_valid(body) AND json_type(body, '$.current_units') = 'OBJECT' THEN map_from_entries([struct_pack(k := k, v := json_extract_string(body, '$.current_units."' || k || '"')) for k in json_keys(body, '$.current_units')]) END AS current_units,
  fetched_at AS ingestion_timestamp
FROM ok
