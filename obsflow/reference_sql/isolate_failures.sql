-- Failed attempts with the first reason that applies.
SELECT response_id, location_id, city, status, error, fetched_at,
  CASE WHEN city IS NULL THEN 'no_city' WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason
FROM (SELECT DISTINCT ON (response_id) * FROM responses) WHERE NOT (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false))
