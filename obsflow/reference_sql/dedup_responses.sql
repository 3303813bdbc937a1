-- One row per response_id.
SELECT response_id, run_id, location_id, city, latitude, longitude, status, body, error, fetched_at FROM (SELECT DISTINCT ON (response_id) * FROM responses)
