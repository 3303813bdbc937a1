-- Successful and failed attempts, raw rows after the append, and raw rows still without a curated key.
WITH a AS (SELECT *, (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AS ok FROM (SELECT DISTINCT ON (response_id) * FROM responses)),
r AS (SELECT city, ingestion_timestamp FROM weather_raw UNION ALL SELECT city, fetched_at FROM a WHERE ok)
SELECT (SELECT count(*) FROM a WHERE ok) AS fetched, (SELECT count(*) FROM a WHERE NOT ok) AS failed,
  (SELECT count(*) FROM r) AS raw_rows,
  (SELECT count(*) FROM r WHERE NOT EXISTS (SELECT 1 FROM weather_curated c WHERE c.city = r.city AND c.ingestion_timestamp = r.ingestion_timestamp)) AS new_rows
