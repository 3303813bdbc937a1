-- Per location: attempts, successes, failures, last success and last status.
WITH a AS (SELECT *, (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AS ok FROM (SELECT DISTINCT ON (response_id) * FROM responses)),
p AS (SELECT location_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS succeeded,
      max(fetched_at) FILTER (WHERE ok) AS last_success, arg_max_null(status, (fetched_at, response_id)) AS last_status FROM a GROUP BY location_id)
SELECT l.location_id, l.city, coalesce(attempts, 0) AS attempts, coalesce(succeeded, 0) AS succeeded,
  coalesce(attempts, 0) - coalesce(succeeded, 0) AS failed, last_success, last_status
FROM locations l LEFT JOIN p USING (location_id)
