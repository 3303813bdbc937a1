-- Streaks of consecutive runs in which a location failed on every attempt.
WITH a AS (SELECT *, (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AS ok FROM (SELECT DISTINCT ON (response_id) * FROM responses)),
pr AS (SELECT location_id, run_id, count(*) AS attempts, min(fetched_at) AS f, max(fetched_at) AS u FROM a GROUP BY ALL HAVING count(*) FILTER (WHERE ok) = 0),
g AS (SELECT *, run_id - row_number() OVER (PARTITION BY location_id ORDER BY run_id) AS grp FROM pr)
SELECT location_id, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS runs, sum(attempts) AS attempts, min(f) AS "from", max(u) AS until
FROM g GROUP BY location_id, grp
