-- Great-circle distance between requested and answered coordinates of successful responses.
WITH s AS (SELECT *, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS blat,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS blon
           FROM (SELECT DISTINCT ON (response_id) * FROM responses) WHERE (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)))
SELECT response_id, location_id, city, blat AS body_latitude, blon AS body_longitude,
  2 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians(blat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(blat)) * pow(sin(radians(blon - longitude) / 2), 2), 0), 1))) AS distance_km,
  2 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians(blat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(blat)) * pow(sin(radians(blon - longitude) / 2), 2), 0), 1))) > 25.0 AS shifted
FROM s WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND blat IS NOT NULL AND blon IS NOT NULL
