-- Attempts, failures and timeouts per location and clock hour of fetch time.
SELECT location_id, date_trunc('hour', fetched_at) AS hour, count(*) AS attempts,
  count(*) FILTER (WHERE NOT (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false))) AS failures, count(*) FILTER (WHERE status IS NULL) AS timeouts
FROM (SELECT DISTINCT ON (response_id) * FROM responses) GROUP BY ALL
