-- Locations without a reading for over three hours: since when, until when, and how many attempts failed.
WITH r AS (SELECT DISTINCT ON (response_id) response_id, location_id, fetched_at,
    COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false) AS ok
  FROM responses),
starts AS (SELECT location_id, fetched_at FROM r WHERE ok UNION SELECT location_id, min(fetched_at) FROM r GROUP BY location_id),
gaps AS (SELECT location_id, fetched_at AS silent_since, lead(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) AS recovered_at FROM starts),
silent AS (SELECT *, coalesce(recovered_at, (SELECT max(fetched_at) FROM r)) AS until FROM gaps)
SELECT s.location_id, silent_since, silent_since + INTERVAL 3 HOUR AS alert_at, recovered_at, count(r.response_id) AS failures
FROM silent s LEFT JOIN r ON r.location_id = s.location_id AND NOT r.ok AND r.fetched_at BETWEEN silent_since AND until
WHERE until > silent_since + INTERVAL 3 HOUR GROUP BY ALL
