-- The valid location to ask for each valid location, by the grid point that usually answers it.
WITH valid AS (SELECT location_id FROM locations WHERE regexp_matches(city, '\S')
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
bodies AS (SELECT DISTINCT response_id, location_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS b
FROM responses WHERE status = 200),
answers AS (SELECT location_id, CAST(b->>'$.latitude' AS DOUBLE) AS lat, CAST(b->>'$.longitude' AS DOUBLE) AS lon, count(*) AS n
FROM bodies WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(b, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') GROUP BY ALL),
usual AS (SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY n DESC, lat, lon) = 1),
places AS (SELECT location_id, lat, lon FROM valid LEFT JOIN usual USING (location_id))
SELECT location_id, lat AS grid_latitude, lon AS grid_longitude,
  CASE WHEN lat IS NULL THEN location_id ELSE min(location_id) OVER (PARTITION BY lat, lon) END AS polled_by,
  CASE WHEN lat IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY lat, lon) END AS served
FROM places
