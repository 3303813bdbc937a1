-- Locations without a successful fetch.
WITH a AS (SELECT *, (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AS ok FROM (SELECT DISTINCT ON (response_id) * FROM responses)),
p AS (SELECT location_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS succeeded FROM a GROUP BY location_id)
SELECT l.location_id, l.city, l.latitude, l.longitude, coalesce(attempts, 0) AS attempts
FROM locations l LEFT JOIN p USING (location_id) WHERE coalesce(succeeded, 0) = 0
