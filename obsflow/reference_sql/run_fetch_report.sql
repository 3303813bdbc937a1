-- Per run: attempts, locations, successes, failures, timeouts and retried locations.
WITH a AS (SELECT *, (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AS ok FROM (SELECT DISTINCT ON (response_id) * FROM responses)),
pl AS (SELECT run_id, location_id, count(*) AS n FROM a GROUP BY ALL)
SELECT run_id, count(*) AS attempts, count(DISTINCT location_id) AS locations, count(*) FILTER (WHERE ok) AS succeeded,
  count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE status IS NULL) AS timeouts,
  (SELECT count(*) FROM pl WHERE pl.run_id = a.run_id AND pl.n > 1) AS retried_locations,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
  count(*) FILTER (WHERE ok) / count(*) AS success_rate
FROM a GROUP BY run_id
